"""The customer and product reports, against a calculation in plain Python."""

from __future__ import annotations

import datetime
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from conftest import rows_of, sample_folder
from starlens.functions.columns import buyer_segment, cost_range
from starlens.operators.baskets import association_rules, count_pairs, lift
from starlens.plans import reports

AS_OF = datetime.date(2026, 1, 15)


def months(first, last):
    return None if first is None or last is None else 12 * (last.year - first.year) + last.month - first.month


def truncated(total, by, if_zero):
    if by == 0:
        return if_zero
    return None if total is None or by is None else int(abs(total) // by) * (1 if total >= 0 else -1)


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def grouped(spark, folder, dim, key, attributes):
    """Dated sales lines by the attributes of each matching dimension row; lines without one under None."""
    rows = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/{dim}.parquet").collect():
        rows[row[key]].append(attributes(row))
    groups = defaultdict(list)
    for sale in spark.read.parquet(f"{folder}/fact_sales.parquet").where("order_date is not null").collect():
        for group in rows.get(sale[key], [None]) if sale[key] is not None else [None]:
            groups[group].append(sale)
    return groups


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_customer_report(spark, sample):
    folder = sample_folder(sample)
    groups = grouped(spark, folder, "dim_customers", "customer_key", lambda c: (
        c.customer_key, c.customer_number, f"{c.first_name or ''} {c.last_name or ''}",
        c.birthdate and AS_OF.year - c.birthdate.year))
    want = {}
    for group, sales in groups.items():
        first, last = min(s.order_date for s in sales), max(s.order_date for s in sales)
        life, spent = months(first, last), total(s.sales_amount for s in sales)
        orders = len({s.order_number for s in sales} - {None})
        segment = "New" if life < 12 else "VIP" if (spent or 0) > 5000 else "Regular"
        want[group or (None, None, " ", None)] = (
            segment, last, months(last, AS_OF), orders, spent, total(s.quantity for s in sales),
            len({s.product_key for s in sales} - {None}), life, truncated(spent, orders, 0), truncated(spent, life, spent))
    got = {r[:4]: r[5:] for r in rows_of(reports.report_customers(spark, folder, as_of=str(AS_OF)))}
    assert got == want


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_product_report(spark, sample):
    folder = sample_folder(sample)
    groups = grouped(spark, folder, "dim_products", "product_key",
                     lambda p: (p.product_key, p.product_name, p.category, p.subcategory, p.cost))
    want = {}
    for group, sales in groups.items():
        first, last = min(s.order_date for s in sales), max(s.order_date for s in sales)
        life, earned = months(first, last), total(s.sales_amount for s in sales)
        orders = len({s.order_number for s in sales} - {None})
        tier = "High Performer" if (earned or 0) > 50000 else "Mid-Range" if (earned or 0) >= 10000 else "Low Performer"
        want[group or (None,) * 5] = (
            last, months(last, AS_OF), tier, life, orders, earned, total(s.quantity for s in sales),
            len({s.customer_key for s in sales} - {None}), truncated(earned, orders, 0), truncated(earned, life, earned))
    report = rows_of(reports.report_products(spark, folder, as_of=str(AS_OF)))
    assert {r[:5]: r[5:13] + r[14:] for r in report} == want
    prices = {r[:5]: r[13] for r in report}
    for group, sales in groups.items():
        each = [s.sales_amount / s.quantity for s in sales if s.quantity and s.sales_amount is not None]
        price = prices[group or (None,) * 5]
        assert price is None if not each else abs(price - sum(each) / len(each)) <= 0.0501


def test_segment_of_buyers_with_unknown_spend(spark):
    rows = spark.createDataFrame([(24, None), (24, 5001), (24, 5000), (11, 9000), (None, None)], "life int, spent int")
    assert [r[0] for r in rows.select(buyer_segment("life", "spent")).collect()] == [
        "Regular", "VIP", "Regular", "New", "New"]


def test_cost_bands_at_their_bounds(spark):
    costs = [0, 99, 100, 500, 501, 1000, 1001, 1500, 1501, 2000, 2001, None]
    rows = spark.createDataFrame([(c,) for c in costs], "cost int")
    assert [r[0] for r in rows.select(cost_range("cost")).collect()] == [
        "Below 100", "Below 100", "100-500", "100-500", "500-1000", "500-1000", "1000-1500", "1000-1500", "1500-2000",
        "1500-2000", "Above 2000", "Above 2000"]


def test_lift_of_very_large_counts(spark):
    rows = spark.range(1).selectExpr("200000000L as t", "1000000000L as a", "2000000000L as b", "100000000000L as n")
    assert rows.select(lift("t", "a", "b", rows["n"])).first()[0] == pytest.approx(10.0)


def test_rules_match_brute_force(spark):
    baskets = {"a": {1, 2, 3}, "b": {1, 2}, "c": {1, 3}, "d": {2}, "e": {1, 2, 3}, "f": set()}
    lines = [(order, product) for order, items in baskets.items() for product in items or {None}]
    sales = spark.createDataFrame(lines + lines[:2], "order_number string, product_key long")
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.orders, r.support, r.confidence, r.lift)
           for r in association_rules(sales, 0.3, 0.7).collect()}
    parts = [set(c) for n in (1, 2, 3) for c in combinations((1, 2, 3), n)]
    count = {tuple(sorted(p)): sum(p <= items for items in baskets.values()) for p in parts}
    want = {}
    for a in parts:
        for b in parts:
            both = count.get(tuple(sorted(a | b)), 0)
            x, y = tuple(sorted(a)), tuple(sorted(b))
            if not a & b and both >= 0.3 * 6 and both / count[x] >= 0.7:
                want[x, y] = (both, both / 6, both / count[x], both / count[x] / (count[y] / 6))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_pairs_of_products_are_counted_by_basket(spark):
    baskets = [[30, 10, 20], [20, 10], [30], []]
    counted = count_pairs(spark.createDataFrame([(b,) for b in baskets], "products array<bigint>"), np.array([30, 10, 20]))
    got = defaultdict(int)
    for row in counted.collect():
        for other, common in zip(row.others, row.common, strict=True):
            got[row.product, other] += common
    assert got == {(0, 0): 2, (1, 1): 2, (2, 2): 2, (0, 1): 1, (1, 0): 1, (0, 2): 1, (2, 0): 1, (1, 2): 2, (2, 1): 2}
