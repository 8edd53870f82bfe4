"""Customer and product reports: one row per buyer or sold product, plus one row for unknown keys.

Each report groups dated sales lines by the attributes of the matching dimension
rows. Rather than joining every sales line to the dimension, the lines are first
aggregated per fact key: they are dealt by key and order into even parts, so
no hot customer or product fills a task, and the dimension join sees one row per key. A report group always carries the dimension
key, so its distinct counts are the key's own; only the one group of unmatched keys
spans several keys. Its sums come from the per-key totals too, and its distinct
counts from the lines that match no dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import (age_group, as_of_date, buyer_segment, full_name, month_diff,
                                        product_segment, year_diff)
from starlens.functions.parts import paired_parts, part_count
from starlens.model import Star
from starlens.session import written

FACT_KEY = "_fact_key"


def _totals() -> list[Column]:
    """Aggregates that add up the figures of orders, keys or copies of a key."""
    return [F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity"),
            F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
            F.sum("ratio_sum").alias("ratio_sum"), F.sum("ratio_n").alias("ratio_n")]


def key_totals(dated: DataFrame, key: str, other_key: str) -> DataFrame:
    """Line measures per fact key, with its numbers of distinct orders and of distinct values of ``other_key``."""
    ratio = F.try_divide(F.col("sales_amount").cast("double"), F.col("quantity"))
    ratio = F.when(F.col("quantity") != 0, ratio)
    lines = dated.withColumnRenamed(key, FACT_KEY)
    parts = part_count(lines)
    orders = (lines.repartition(parts, FACT_KEY, "order_number").groupBy(FACT_KEY, "order_number")
              .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                   F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                   F.sum(ratio).alias("ratio_sum"), F.count(ratio).alias("ratio_n")))
    others = lines.select(FACT_KEY, other_key).repartition(parts, FACT_KEY, other_key).distinct()
    return (orders.unionByName(others, allowMissingColumns=True).groupBy(FACT_KEY)
            .agg(*_totals(), F.count("order_number").alias("total_orders"), F.count(other_key).alias("total_others")))


def entity_totals(dated: DataFrame, dim: DataFrame, key: str, other_key: str, group_cols: Sequence[Column]) -> DataFrame:
    """Line measures per dimension group (``group_cols`` include the key), plus one all-NULL group for unmatched lines."""
    groups = dim.select(F.col(key).alias("_dim_key"), *group_cols)
    names = groups.columns[1:]
    keyed, groups = paired_parts(written(key_totals(dated, key, other_key), "key-totals"), groups, FACT_KEY, "_dim_key")
    same_key = F.col(FACT_KEY) == F.col("_dim_key")
    # A group has one key, so naming it changes no group, but lets each part form its own.
    matched = keyed.join(groups, same_key).groupBy("_dim_key", *names).agg(
        *_totals(), F.max("total_orders").alias("total_orders"), F.max("total_others").alias("total_others")).drop("_dim_key")
    # Keys with no dimension row, and the NULL key, which never matches. They are few, so lines are picked out where they are.
    unknown = written(keyed.join(groups.select("_dim_key"), same_key, "left_anti"), "unknown-keys")
    lines = dated.select(key, "order_number", other_key)
    counts = lines.join(unknown, F.col(key) == F.col(FACT_KEY), "left_semi").union(lines.where(F.col(key).isNull())).agg(
        F.count_distinct("order_number").alias("total_orders"), F.count_distinct(other_key).alias("total_others"))
    unmatched = (unknown.agg(*_totals(), F.count(F.lit(1)).alias("_keys")).where(F.col("_keys") > 0).drop("_keys")
                 .crossJoin(counts).withColumns({n: F.lit(None).cast(groups.schema[n].dataType) for n in names}))
    return matched.unionByName(unmatched)


def _averages(total: str, orders: str, lifespan: str) -> tuple[Column, Column]:
    per_order = F.when(F.col(orders) == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("div", F.col(total), F.col(orders)))
    per_month = F.when(F.col(lifespan) == 0, F.col(total)).otherwise(
        F.call_function("div", F.col(total), F.col(lifespan)))
    return per_order, per_month


def customer_report(star: Star, as_of=None) -> DataFrame:
    """One row per (customer_key, customer_number, customer_name, age) of buyers, unknown buyers in one row."""
    ref = as_of_date(as_of)
    c = star.customers
    groups = [F.col("customer_key"), F.col("customer_number"),
              full_name("first_name", "last_name").alias("customer_name"),
              year_diff("birthdate", ref).alias("age")]
    totals = entity_totals(star.dated_sales, c, "customer_key", "product_key", groups)
    # The unmatched group has no name parts, which reads as a single space.
    totals = totals.withColumn("customer_name", F.coalesce("customer_name", full_name(F.lit(None), F.lit(None))))
    lifespan = month_diff("first_order", "last_order")
    per_order, per_month = _averages("total_sales", "total_orders", "lifespan")
    return (totals.withColumn("lifespan", lifespan)
            .select("customer_key", "customer_number", "customer_name", "age",
                    age_group("age").alias("age_group"),
                    buyer_segment("lifespan", "total_sales").alias("customer_segment"),
                    "last_order",
                    month_diff("last_order", ref).alias("recency"),
                    "total_orders", "total_sales", "total_quantity",
                    F.col("total_others").alias("total_products"),
                    "lifespan",
                    per_order.alias("avg_order_value"),
                    per_month.alias("avg_monthly_spend")))


def product_report(star: Star, as_of=None) -> DataFrame:
    """One row per (product_key, product_name, category, subcategory, product_cost) of sold products."""
    ref = as_of_date(as_of)
    groups = [F.col("product_key"), F.col("product_name"), F.col("category"), F.col("subcategory"),
              F.col("cost").alias("product_cost")]
    totals = entity_totals(star.dated_sales, star.products, "product_key", "customer_key", groups)
    per_order, per_month = _averages("total_sales", "total_orders", "lifespan")
    avg_price = F.round(F.col("ratio_sum") / F.col("ratio_n"), 1)
    return (totals.withColumn("lifespan", month_diff("first_order", "last_order"))
            .select("product_key", "product_name", "category", "subcategory", "product_cost",
                    F.col("last_order").alias("last_sale"),
                    month_diff("last_order", ref).alias("recency_in_months"),
                    product_segment("total_sales").alias("product_segment"),
                    "lifespan", "total_orders", "total_sales", "total_quantity",
                    F.col("total_others").alias("total_customers"),
                    F.when(F.col("ratio_n") > 0, avg_price).alias("avg_selling_price"),
                    per_order.alias("avg_order_revenue"),
                    per_month.alias("avg_monthly_revenue")))


def segment_totals(report: DataFrame) -> DataFrame:
    """Products and revenue per revenue tier of the product report, largest tier first."""
    return (report.groupBy("product_segment")
            .agg(F.count("product_key").alias("total_products"), F.sum("total_sales").alias("total_sales"))
            .orderBy(F.col("total_products").desc()))
