"""Large tables are dealt into even parts before their rows are grouped, so that a task's memory stays bounded."""

from __future__ import annotations

import contextlib
import datetime
import io

from pyspark.sql import functions as F

from starlens.functions.joins import rows_of_keys
from starlens.functions.parts import in_parts, paired_parts
from starlens.model import Star
from starlens.operators import segments
from starlens.operators.quality import duplicate_rows
from starlens.operators.reports import key_totals

SALES = ("order_number string, product_key long, customer_key long, order_date date, shipping_date date, due_date date, "
         "sales_amount int, quantity smallint, price int")


def dealt_first(df) -> bool:
    """Whether the plan deals all rows that it reads out to other tasks before it groups them."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    raw = False
    for line in reversed(plan.getvalue().splitlines()):
        raw = (raw or "Scan" in line) and "Exchange" not in line
        if raw and "Aggregate" in line:
            return False
    return True


def test_parts_follow_the_number_of_rows(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as k")
    dealt = in_parts(rows, "id", "k", part_rows=100)
    assert dealt.rdd.getNumPartitions() == 11 and sorted(dealt.collect()) == sorted(rows.collect())
    assert in_parts(rows.limit(0), "id").count() == 0


def test_parts_are_few_enough_to_deal_rows_without_sorting(spark):
    rows = spark.range(1000)
    assert in_parts(rows, "id", part_rows=1).rdd.getNumPartitions() == 200
    left, right = paired_parts(rows, rows.limit(10).withColumnRenamed("id", "other"), "id", "other", part_rows=100)
    assert left.rdd.getNumPartitions() == right.rdd.getNumPartitions() == 11
    assert left.join(right, F.col("id") == F.col("other")).count() == 10


def test_customer_and_product_totals_are_grouped_in_parts(spark):
    sales = spark.createDataFrame([("a", 1, 2, None, None, None, 5, 1, 5)], SALES)
    assert dealt_first(key_totals(sales, "customer_key", "product_key"))
    assert dealt_first(key_totals(sales, "product_key", "customer_key"))


def test_repeated_rows_are_counted_in_parts(spark):
    row = ("a", 1, 2, None, None, None, 5, 1, 5)
    found = duplicate_rows(spark.createDataFrame([row, row, (*row[:-1], None)], SALES))
    assert dealt_first(found) and [tuple(r) for r in found.collect()] == [(*row, 2)]


def test_customer_orders_are_summed_in_parts(spark, monkeypatch):
    sales = spark.createDataFrame([("a", 1, 2, datetime.date(2025, 1, 1), None, None, 5, 1, 5)] * 2, SALES)
    customers = spark.createDataFrame([(2, datetime.date(1990, 1, 1))] * 2, "customer_key long, birthdate date")
    stored = []
    monkeypatch.setattr(segments, "written", lambda df, job: stored.append(df) or df)
    found = segments.age_group_sales(Star(sales, customers, customers), "2025-06-01").collect()
    assert [tuple(r) for r in found] == [("25-40", 1, 1, 20)] and dealt_first(stored[0])


def test_wide_rows_are_left_in_place_unless_their_key_is_wanted(spark):
    rows = spark.range(-500, 500).selectExpr("id as key", "repeat('x', 10) as text").union(
        spark.createDataFrame([(None, "y"), (7, "z")], "key long, text string"))
    keys = spark.createDataFrame([(7,), (-3,), (9000,)], "key long")
    found = rows_of_keys(rows, keys, "key")
    assert sorted(tuple(r) for r in found.collect()) == [(-3, "x" * 10), (7, "x" * 10), (7, "z")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_bits") > plan.index("Join Inner, (key") and plan.count("Join Inner") == 2
