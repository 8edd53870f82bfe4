"""Erasure of inactive customers on made-up rows, and what is stored after it."""

from __future__ import annotations

import datetime

from conftest import sample_folder
from starlens.model import LANDED_LINES_SCHEMA
from starlens.operators.erasure import without_expired_lines
from starlens.plans.loading import expire_customer_data
from starlens.sources.warehouse import Warehouse


def test_lines_of_expired_keys_go(spark):
    at = datetime.datetime(2025, 1, 1)
    # Made-up lines: quoted, cut short and with other keys that begin alike.
    lines = ["7", "7,1,CU", '"7",x', "7\r", "70,1", "-7,1", "x,7", "", "7 ,a"]
    rows = [("dim_customers", "f", at, n, line) for n, line in enumerate(lines, start=1)] + [("fact_sales", "g", at, 2, "7,1")]
    kept = without_expired_lines(spark.createDataFrame(rows, LANDED_LINES_SCHEMA),
                                 spark.createDataFrame([(7,)], "customer_key long"))
    assert sorted(map(tuple, kept.collect())) == sorted([rows[0], *rows[4:]])


def test_a_second_run_changes_nothing(spark, scratch):
    runs = []
    for _ in range(2):
        table = expire_customer_data(spark, sample_folder("odd"), as_of="2026-01-01", warehouse=scratch)
        landed = Warehouse(spark, scratch).table("landed_lines")
        runs.append([sorted(map(repr, df.collect())) for df in (table, landed)])
    assert runs[0] == runs[1]
