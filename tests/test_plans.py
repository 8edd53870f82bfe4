"""Plan checks: analyses stay inside the JVM, prune columns, and use the intended physical operators."""

from __future__ import annotations

import pytest

from conftest import sample_folder
from starlens.plans import magnitude, rankings, reports, trends


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [magnitude.revenue_by_category, magnitude.key_metrics, rankings.top_customers,
                                 trends.product_yearly_performance, reports.report_customers])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, sample_folder("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_n_is_a_distributed_top_k(spark):
    text = plan_text(rankings.top_customers(spark, sample_folder("sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_key_metrics_reads_the_fact_table_once(spark):
    text = plan_text(magnitude.key_metrics(spark, sample_folder("sf0.01")))
    assert text.count("fact_sales.parquet]") == 1


def test_breakdown_reads_only_needed_columns(spark):
    df = magnitude.revenue_by_category(spark, sample_folder("sf0.01"))
    text = plan_text(df)
    assert "ReadSchema: struct<product_key:bigint,sales_amount:int>" in text


def test_breakdown_aggregates_before_the_join(spark):
    df = magnitude.revenue_by_customer(spark, sample_folder("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join LeftOuter")
    assert join_at >= 0 and "Aggregate" in text[join_at:]
