"""Approximate answers for very large histories: distinct counts, quantiles and heavy hitters.

The sketches are mergeable aggregates, so Spark computes them with partial
aggregation per task and a small merge after the shuffle; no raw values travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import month_start


def distinct_customers_by_month(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per month from HyperLogLog sketches.

    With ``lg_config_k=14`` the relative standard error is about 0.8%; small
    counts stay exact because the sketch keeps individual hashes until it fills.
    ``monthly_customer_sketches`` exposes the sketches themselves, which can be
    stored per month and merged with ``hll_union_agg`` into any longer period.
    """
    sketches = monthly_customer_sketches(sales, lg_config_k)
    return sketches.select("order_date",
                           F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers")).orderBy(
        "order_date")


def monthly_customer_sketches(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("order_date"))
            .agg(F.hll_sketch_agg("customer_key", lg_config_k).alias("sketch")))


def order_values(sales: DataFrame) -> DataFrame:
    """Value of every order (sum of its lines), orders with no known amount left out."""
    return (sales.where(F.col("order_number").isNotNull())
            .groupBy("order_number").agg(F.sum("sales_amount").alias("order_value"))
            .where(F.col("order_value").isNotNull()))


def order_value_quantiles(sales: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order value; rank error at most ``1/accuracy`` of the order count.

    Each result is the value of an actual order (Greenwald-Khanna summary).
    """
    qs = list(quantiles)
    est = order_values(sales).agg(F.percentile_approx("order_value", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "order_value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("order_value").cast("double"))


def heavy_hitters(sales: DataFrame, key: str = "product_key", phi: float = 0.01) -> DataFrame:
    """Keys on at least ``phi`` of all rows, with their line counts.

    Keys come from the product catalogue, so the per-key counts are a small table
    built by partial aggregation in every task; the counts are therefore exact,
    well inside any approximation bound, and cost one shuffle of a few rows per task.
    """
    n = sales.agg(F.count(F.lit(1))).scalar()
    return (sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= F.lit(phi) * n)
            .select(key, F.col("lines").cast("double").alias("approx_lines"))
            .orderBy(F.col("approx_lines").desc(), key))
