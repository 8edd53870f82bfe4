"""Report jobs: the customer and product reports, published under their names, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.model import Star
from starlens.operators import reports as rep


def report_customers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Customer report for ``as_of`` (default today), registered as the session view ``report_customers``."""
    report = rep.customer_report(Star.read(spark, folder), as_of)
    report.createOrReplaceTempView("report_customers")
    return report


def report_products(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Product report for ``as_of`` (default today), registered as the session view ``report_products``."""
    report = rep.product_report(Star.read(spark, folder), as_of)
    report.createOrReplaceTempView("report_products")
    return report


def product_segment_counts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return rep.segment_totals(rep.product_report(Star.read(spark, folder), as_of))
