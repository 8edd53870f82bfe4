"""Segmentation of customers and products by fixed rules and by score.

Per-customer figures are built from a per-key aggregate of the sales lines
(partial aggregation absorbs a customer with a huge share of the lines), then
joined to the dimension, whose repeated keys multiply the sales as a line-level
join would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import (age_group, as_of_date, cost_range, customer_segment, month_diff,
                                        month_start, year_diff)
from starlens.functions.parts import in_parts
from starlens.model import Star
from starlens.operators.ranking import count_below
from starlens.session import written

FACT_KEY = "_fact_key"


def cost_range_counts(products: DataFrame) -> DataFrame:
    """Product rows (with a key) per cost band, largest band first."""
    return (products.groupBy(cost_range("cost").alias("cost_range"))
            .agg(F.count("product_key").alias("total_products"))
            .orderBy(F.col("total_products").desc()))


def customer_segments(star: Star, min_months: int = 12, vip_above: int = 5000) -> DataFrame:
    """Spend, lifespan in months and segment of every distinct customer key of the dimension.

    All sales lines count, undated ones too; a key present k times in the
    dimension counts its sales k times. Customers without sales get NULL spend
    and lifespan and fall into 'New'.
    """
    keyed = (star.sales.groupBy(F.col("customer_key").alias(FACT_KEY))
             .agg(F.sum("sales_amount").alias("sales"), F.min("order_date").alias("first_order"),
                  F.max("order_date").alias("last_order")))
    copies = star.customers.groupBy("customer_key").agg(F.count(F.lit(1)).alias("copies"))
    joined = copies.join(keyed, F.col("customer_key") == F.col(FACT_KEY), "left")
    return (joined.select("customer_key",
                          (F.col("sales") * F.col("copies")).alias("total_sales"),
                          month_diff("first_order", "last_order").alias("lifespan"))
            .withColumn("customer_segment", customer_segment("lifespan", "total_sales", min_months, vip_above))
            .orderBy(F.col("customer_key").asc_nulls_first()))


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers (non-NULL keys) per segment, largest first."""
    return (segments.groupBy("customer_segment").agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.col("total_customers").desc()))


def segments_by_country(star: Star) -> DataFrame:
    """Customers per (country, segment); a key with rows in several countries counts in each."""
    segs = customer_segments(star).where(F.col("customer_key").isNotNull()).select("customer_key",
                                                                                   "customer_segment")
    countries = star.customers.where(F.col("customer_key").isNotNull()).select("customer_key", "country").distinct()
    return (countries.join(segs, "customer_key")
            .groupBy("country", "customer_segment").agg(F.count("customer_key").alias("total_customers"))
            .orderBy(F.col("country").asc_nulls_first(), F.col("customer_segment").asc_nulls_first()))


def age_group_sales(star: Star, as_of=None) -> DataFrame:
    """Buyers, orders and revenue of dated sales per customer age group at ``as_of``.

    Unmatched sales and unknown birthdates fall into 'Over 65'. Lines are first summed per customer and order, in
    even parts. Revenue and buyers then come from one row per customer, and orders from distinct (group, order) pairs.
    """
    orders = written(in_parts(star.dated_sales.select(F.col("customer_key").alias(FACT_KEY), "order_number", "sales_amount"),
                              FACT_KEY, "order_number")
                     .groupBy(FACT_KEY, "order_number").agg(F.sum("sales_amount").alias("sales")), "customer-orders")
    group = age_group(year_diff("birthdate", as_of_date(as_of))).alias("age_group")
    known = (star.customers.where(F.col("customer_key").isNotNull()).groupBy("customer_key", group)
             .agg(F.count(F.lit(1)).alias("copies")))
    same_key = F.col(FACT_KEY) == F.col("customer_key")
    found = F.coalesce("age_group", age_group(F.lit(None))).alias("age_group")
    buyers = (orders.groupBy(FACT_KEY).agg(F.sum("sales").alias("sales")).join(known, same_key, "left")
              .groupBy(found).agg(F.count("customer_key").alias("total_customers"),
                                  F.sum(F.col("sales") * F.coalesce("copies", F.lit(1))).alias("total_sales")))
    grouped = written(orders.join(known, same_key, "left").select(found, "order_number"), "group-orders")
    counts = (in_parts(grouped, "age_group", "order_number").distinct()
              .groupBy("age_group").agg(F.count("order_number").alias("total_orders")))
    return (buyers.join(counts, "age_group")
            .select("age_group", "total_customers", "total_orders", "total_sales")
            .orderBy(F.col("total_sales").desc_nulls_last()))


def buyer_activity(sales: DataFrame) -> DataFrame:
    """Dated lines with a customer key, orphans included: the input of the buyer-behaviour analyses."""
    return sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())


def rfm_scores(sales: DataFrame, as_of=None, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores (1 to ``buckets``) of every buying customer key.

    A score is ``1 + floor(buckets * below / N)`` where ``below`` counts customers
    with a strictly worse value, so ties share a score. Scores never fall as values
    rise, so the least value of each score is all that scoring needs; these come from
    a distributed prefix sum over the histograms of all three measures at once.
    The per-customer figures are written to the shared folder, so the sales lines are read once.
    """
    ref = as_of_date(as_of)
    per_key = written(
        buyer_activity(sales).groupBy("customer_key")
        .agg(month_diff(F.max("order_date"), ref).alias("recency_months"),
             F.count_distinct("order_number").alias("frequency"),
             F.sum(F.coalesce("sales_amount", F.lit(0))).alias("monetary")), "customer-figures")
    # Lower recency is better, so recency is ranked by its negation.
    measures = {"r_score": -F.col("recency_months"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value"))
                                 for name, value in measures.items()])).alias("v")
    below = count_below(per_key.select(values).groupBy("v").agg(F.count(F.lit(1)).alias("n")).select("v.*", "n"), "measure",
                        "value", "n")
    score = (F.call_function("div", F.col("below") * buckets, F.col("total")) + 1).cast("int").alias("score")
    least = below.groupBy("measure", score).agg(F.min("value").alias("least")).collect()  # at most 3 * buckets rows

    def scored(name: str) -> Column:
        steps = sorted((row.least, row.score) for row in least if row.measure == name)
        return F.coalesce(*[F.when(measures[name] >= value, F.lit(step)) for value, step in reversed(steps)],
                          F.lit(None).cast("int"))

    return per_key.select("customer_key", "recency_months", "frequency", "monetary", *[scored(m).alias(m) for m in measures]
                          ).withColumn("rfm", F.concat(*[F.col(m).cast("string") for m in measures]))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month.

    Works on distinct (customer, month) pairs, whose number per customer is bounded
    by the calendar, so a very active customer cannot skew the shuffle.
    """
    active = buyer_activity(sales).select("customer_key", month_start("order_date").alias("month")).distinct()
    first = Window.partitionBy("customer_key")
    active = active.withColumn("cohort_month", F.min("month").over(first))
    sizes = active.where(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return (active.groupBy("cohort_month", month_diff("cohort_month", "month").alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
            .orderBy("cohort_month", "month_offset"))


def monthly_new_customers(sales: DataFrame) -> DataFrame:
    """Per month: active buyers, first-time buyers, returning buyers and first-time buyers' revenue."""
    per_month = (buyer_activity(sales)
                 .groupBy("customer_key", month_start("order_date").alias("order_date"))
                 .agg(F.sum("sales_amount").alias("revenue")))
    per_month = per_month.withColumn("_first", F.min("order_date").over(Window.partitionBy("customer_key")))
    is_new = F.col("order_date") == F.col("_first")
    return (per_month.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("active_customers"), F.count_if(is_new).alias("new_customers"),
                 F.sum(F.when(is_new, F.col("revenue"))).alias("new_revenue"))
            .select("order_date", "active_customers", "new_customers",
                    (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
                    "new_revenue")
            .orderBy("order_date"))
