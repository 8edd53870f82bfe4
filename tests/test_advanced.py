"""Analyses without a SQL statement, checked against brute force, exact bounds or held-out data."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from conftest import sample_folder
from starlens.model import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA, Star
from starlens.operators import baskets, ranking, segments, sketches


@pytest.fixture(scope="module")
def facts():
    return pq.read_table(f"{sample_folder('sf0.01')}/fact_sales.parquet").to_pylist()


@pytest.fixture(scope="module")
def sales(spark):
    return spark.read.parquet(f"{sample_folder('sf0.01')}/fact_sales.parquet")


def _baskets(facts):
    out = defaultdict(set)
    for r in facts:
        if r["order_number"] is not None:
            out[r["order_number"]]
            if r["product_key"] is not None:
                out[r["order_number"]].add(r["product_key"])
    return out


def test_product_pairs_brute_force(sales, facts):
    bk = _baskets(facts)
    n = len(bk)
    single, pair = Counter(), Counter()
    for items in bk.values():
        single.update(items)
        pair.update(itertools.combinations(sorted(items), 2))
    want = {(a, b): (c, single[a], single[b]) for (a, b), c in pair.items() if c >= 20}
    got = {(r["product_key_a"], r["product_key_b"]): r for r in baskets.product_pairs(sales, 20).collect()}
    assert set(got) == set(want)
    for k, (c, oa, ob) in want.items():
        r = got[k]
        assert (r["orders_together"], r["orders_a"], r["orders_b"]) == (c, oa, ob)
        assert r["support"] == pytest.approx(c / n) and r["confidence_a_b"] == pytest.approx(c / oa)
        assert r["lift"] == pytest.approx(c * n / (oa * ob))


def test_frequent_sets_brute_force(sales, facts):
    bk = _baskets(facts)
    n, min_support = len(bk), 0.01
    counts = Counter()
    for items in bk.values():
        for size in range(1, 4):
            counts.update(itertools.combinations(sorted(items), size))
    want = {k: c for k, c in counts.items() if c >= min_support * n}
    got = {tuple(r["products"]): (r["orders"], r["set_size"]) for r in baskets.frequent_sets(sales, min_support)
           .collect()}
    assert max(len(k) for k in got) <= 3
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] == len(k) for k, v in got.items())


def test_count_below_matches_brute_force(spark):
    values = {"a": [5, 1, 5, 3, 9, 1, 1, 7, 5, 2], "b": [4], "c": list(range(20))}
    histogram = spark.createDataFrame([(g, v, own.count(v)) for g, own in values.items() for v in set(own)],
                                      "g string, v int, n long")
    got = {(r["g"], r["v"]): (r["below"], r["total"])
           for r in ranking.count_below(histogram, "g", "v", "n", parts=3).collect()}
    assert got == {(g, v): (sum(w < v for w in own), len(own)) for g, own in values.items() for v in own}


def test_rfm_scores_brute_force(sales, facts):
    as_of = date(2026, 1, 15)
    per = defaultdict(lambda: [None, set(), 0])
    for r in facts:
        if r["order_date"] is None or r["customer_key"] is None:
            continue
        p = per[r["customer_key"]]
        p[0] = max(p[0], r["order_date"]) if p[0] else r["order_date"]
        if r["order_number"] is not None:
            p[1].add(r["order_number"])
        p[2] += r["sales_amount"] or 0
    rec = {k: 12 * (as_of.year - v[0].year) + as_of.month - v[0].month for k, v in per.items()}
    freq = {k: len(v[1]) for k, v in per.items()}
    mon = {k: v[2] for k, v in per.items()}
    n = len(per)

    def score(vals, k, better_low=False):
        below = sum(1 for x in vals.values() if (x > vals[k] if better_low else x < vals[k]))
        return 1 + (5 * below) // n

    got = {r["customer_key"]: r for r in segments.rfm_scores(sales, "2026-01-15").collect()}
    assert set(got) == set(per)
    for k in per:
        r = got[k]
        assert (r["recency_months"], r["frequency"], r["monetary"]) == (rec[k], freq[k], mon[k])
        assert (r["r_score"], r["f_score"], r["m_score"]) == (score(rec, k, True), score(freq, k), score(mon, k))
        assert r["rfm"] == f"{r['r_score']}{r['f_score']}{r['m_score']}"


def test_approximations_within_their_bounds(sales, facts):
    months = defaultdict(set)
    for r in facts:
        if r["order_date"] is not None and r["customer_key"] is not None:
            months[r["order_date"].replace(day=1)].add(r["customer_key"])
    got = {r["order_date"]: r["approx_customers"] for r in sketches.distinct_customers_by_month(sales).collect()}
    dated_months = {r["order_date"].replace(day=1) for r in facts if r["order_date"] is not None}
    assert set(got) == dated_months
    for m, est in got.items():
        exact = len(months.get(m, ()))
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact

    values = defaultdict(list)
    for r in facts:
        if r["order_number"] is not None:
            values[r["order_number"]].append(r["sales_amount"])
    order_values = sorted(sum(v for v in vs if v is not None) for vs in values.values()
                          if any(v is not None for v in vs))
    n = len(order_values)
    for r in sketches.order_value_quantiles(sales).collect():
        ranks = [i + 1 for i, v in enumerate(order_values) if v == r["order_value"]]
        assert ranks and min(abs(rank - r["quantile"] * n) for rank in ranks) <= 0.01 * n

    lines = Counter(r["product_key"] for r in facts if r["product_key"] is not None)
    total = len(facts)
    got = {r["product_key"]: r["approx_lines"] for r in sketches.heavy_hitters(sales, phi=0.01).collect()}
    assert {k for k, c in lines.items() if c >= 0.01 * total} <= set(got)
    assert all(lines[k] >= 0.9 * 0.01 * total and abs(v - lines[k]) <= 0.001 * total for k, v in got.items())


def _series_star(spark, monthly):
    """A star whose only sales follow ``monthly`` (category -> [(month start, revenue)]); made up for the test."""
    products = [(i, None, None, f"P{i}", None, cat, None, None, 1, None, None) for i, cat in enumerate(monthly)]
    sales = []
    for i, (cat, points) in enumerate(monthly.items()):
        for d, v in points:
            sales.append((f"O{i}-{d}", i, 1, d, None, None, v, 1, v))
    return Star(sales=spark.createDataFrame(sales, SALES_SCHEMA),
                customers=spark.createDataFrame([], CUSTOMERS_SCHEMA),
                products=spark.createDataFrame(products, PRODUCTS_SCHEMA))
