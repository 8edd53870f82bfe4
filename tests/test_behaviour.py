"""Sequences and suggestions of products: against full enumeration, and against the most popular products."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from itertools import chain, combinations, product

import numpy as np
import pytest

from conftest import duck, sample_folder
from starlens.model import PRODUCTS_SCHEMA, SALES_SCHEMA, read_table
from starlens.operators.rhythm import buyers_by_period, buying_episodes, monthly_buyers, time_to_next_order
from starlens.operators.suggestions import product_links, purchase_sequences, suggest_products

DAY = datetime.date(2025, 1, 1)


def sales(spark, rows):
    """Made-up sales lines from (customer, product, day) or (customer, product, day, order, amount)."""
    full = [(*r, f"SO{i}", 1)[:5] if len(r) == 3 else r for i, r in enumerate(rows)]
    return spark.createDataFrame([(order, p, c, None if d is None else DAY + datetime.timedelta(days=d), None, None, amount,
                                   1, 1) for c, p, d, order, amount in full], SALES_SCHEMA)


def subsets(items):
    return chain.from_iterable(combinations(items, n) for n in range(len(items) + 1))


def test_sequences_equal_full_enumeration(spark):
    draw = random.Random(8)
    rows = [(draw.choice([None, *range(25)]), draw.choice([None, *range(5)]), draw.choice([None, *range(6)])) for _ in range(220)]
    firsts = defaultdict(dict)
    for customer, item, day in rows:
        if None not in (customer, item, day):
            firsts[customer][item] = min(day, firsts[customer].get(item, day))
    counts = Counter()
    for own in firsts.values():
        days = [sorted(i for i, d in own.items() if d == day) for day in sorted(set(own.values()))]
        counts.update({tuple(s for s in chosen if s) for chosen in product(*(list(subsets(d)) for d in days))} - {()})
    total = len(firsts)
    got = purchase_sequences(sales(spark, rows + rows[:20]), 0.2).collect()
    assert {tuple(map(tuple, r.sequence)): r.total_customers for r in got} == {
        s: n for s, n in counts.items() if n >= 0.2 * total}
    for r in got:
        start = tuple(map(tuple, r.sequence[:-1]))
        assert r.support == pytest.approx(r.total_customers / total)
        assert r.confidence == (pytest.approx(r.total_customers / counts[start]) if start else None)
    assert purchase_sequences(sales(spark, []), 0.2).count() == 0


@pytest.mark.parametrize("as_of", ["2022-06-30", "2024-12-31"])
def test_suggestions_beat_the_most_popular_products(spark, as_of):
    folder = sample_folder("sf0.1")
    got = suggest_products(read_table(spark, folder, "fact_sales"), read_table(spark, folder, "dim_products"), as_of).toPandas()
    con = duck(folder)
    con.register("got", got)
    hits, popular, customers = con.execute(f"""
        WITH s AS (SELECT DISTINCT customer_key, product_key, order_date > DATE '{as_of}' AS later FROM fact_sales
                   WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
                     AND product_key IN (SELECT product_key FROM dim_products)),
        b AS (SELECT product_key, count(*) AS buyers FROM s WHERE NOT later GROUP BY ALL),
        r AS (SELECT c.customer_key, b.product_key FROM (SELECT DISTINCT customer_key FROM s WHERE NOT later) c, b
              ANTI JOIN (FROM s WHERE NOT later) o ON o.customer_key = c.customer_key AND o.product_key = b.product_key
              QUALIFY row_number() OVER (PARTITION BY c.customer_key ORDER BY buyers DESC, b.product_key) <= 5),
        n AS (SELECT customer_key, product_key FROM s WHERE later)
        SELECT (SELECT count(*) FROM got SEMI JOIN n USING (customer_key, product_key)),
               (SELECT count(*) FROM r SEMI JOIN n USING (customer_key, product_key)),
               (SELECT count(DISTINCT customer_key) FROM s WHERE NOT later)""").fetchone()
    assert customers >= 10_000
    assert hits > 1.01 * popular


def test_suggestions_are_new_products_in_order(spark):
    rows = [(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 2, 1), (2, 3, 1), (3, 1, 0), (4, 4, 0), (4, 9, 0), (None, 5, 0),
            (5, 5, None), (6, 6, 400), *[(7, p, 0) for p in (1, 2, 3, 4)]]
    products = spark.createDataFrame([(p, *[None] * 10) for p in (1, 2, 3, 4, 5, 6, 1, None)], PRODUCTS_SCHEMA)
    for n in (1, 2, 10):
        got = defaultdict(list)
        for r in suggest_products(sales(spark, rows + rows), products, "2025-06-01", n).orderBy("product_rank").collect():
            got[r.customer_key].append((r.product_rank, r.product_key))
        bought = {1: {1, 2}, 2: {1, 2, 3}, 3: {1}, 4: {4}}
        assert set(got) == set(bought)
        for customer, own in bought.items():
            ranks, keys = zip(*got[customer], strict=True)
            assert ranks == tuple(range(1, min(n, 4 - len(own)) + 1))
            assert len(set(keys)) == len(keys) and not set(keys) & own and set(keys) <= {1, 2, 3, 4}
        assert got[3][0] == (1, 2)
    assert suggest_products(sales(spark, []), products).count() == 0


def test_links_are_the_products_most_alike_in_buyers(spark):
    baskets = spark.createDataFrame([([5, 6, 7],), ([5, 6],), ([5],), ([7],)], "products array<bigint>")
    links = product_links(baskets, np.array([5, 7, 6]), np.array([3, 2, 2]), links=1).collect()
    assert {r.product: (r.others, r.strength) for r in links} == {0: ([2], [816497]), 1: ([2], [500000]), 2: ([0], [816497])}


def test_episodes_split_only_beyond_the_gap(spark):
    rows = [(1, 1, 0, "A", 5), (1, 2, 0, "A", None), (1, 1, 0, "B", 1), (1, 1, 30, "A", 2), (1, 1, 61, "C", None),
            (1, 1, 61, None, None), (2, 1, None, "D", 9), (None, 1, 3, "E", 9)]
    day = [DAY + datetime.timedelta(days=n) for n in (0, 30, 61)]
    assert sorted(map(tuple, buying_episodes(sales(spark, rows)).collect())) == [
        (1, day[0], day[1], 2, 8, None), (1, day[2], day[2], 1, None, 31)]


def test_waits_equal_the_textbook_estimate(spark):
    """Five waits: two end after 2 days, one after 5; open ones have lasted 2 and 9 days."""
    rows = [(1, 1, 0), (1, 1, 2), (1, 2, 2), (1, 1, 7), (2, 1, 5), (2, 1, 7), (2, 1, 50)]
    got = [tuple(r) for r in time_to_next_order(sales(spark, rows), "2025-01-10").collect()]
    assert got == [(2, 5, 2, pytest.approx(3 / 5)), (5, 1, 1, 0.0)]


def test_summaries_of_parts_answer_for_the_whole(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, -5, 1, 32768, 32769, 10**12, *range(50)]), 1, draw.choice([None, *range(0, 300, 20)]))
            for _ in range(400)]
    merged = monthly_buyers(sales(spark, rows[:200])).unionByName(monthly_buyers(sales(spark, rows[150:])))
    merged = merged.groupBy("month", "bucket").agg({"customers": "bitmap_or_agg"}).toDF("month", "bucket", "customers")
    months = defaultdict(set)
    for customer, _, day in rows:
        if customer is not None and day is not None:
            months[(DAY + datetime.timedelta(days=day)).replace(day=1)].add(customer)
    assert {(r[0], r[1]): r[2] for r in buyers_by_period(merged).collect()} == {
        (a, b): len(set().union(*(own for m, own in months.items() if a <= m <= b))) for a in months for b in months if a <= b}
