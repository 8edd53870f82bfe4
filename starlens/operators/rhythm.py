"""When customers buy: episodes of activity, waits for the next order, and buyers of any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starlens.functions.columns import as_of_date, month_start
from starlens.operators.segments import buyer_activity


def in_time() -> WindowSpec:
    return Window.partitionBy("customer_key").orderBy("order_date")


def buying_episodes(sales: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Each customer's purchases, split wherever more than ``max_gap_days`` pass between two order dates.

    Returns the first and last order date, orders and revenue of each episode, and the days since the one
    before. Windows run over the distinct days of a customer, of which the calendar bounds the number. An
    order whose lines have several dates counts once in an episode.
    """
    lines = buyer_activity(sales).groupBy("customer_key", "order_date", "order_number").agg(F.sum("sales_amount").alias("s"))
    days = lines.select("customer_key", "order_date").distinct()
    before = F.lag("order_date").over(in_time())
    starts = days.withColumn("pause", F.date_diff("order_date", before)).withColumn(
        "start", F.when(F.col("pause").isNull() | (F.col("pause") > max_gap_days), F.col("order_date")))
    of_day = starts.select("customer_key", "order_date", F.max("start").over(in_time()).alias("first_order"),
                           F.when(F.col("start").isNotNull(), F.col("pause")).alias("pause"))
    return (lines.join(of_day, ["customer_key", "order_date"]).groupBy("customer_key", "first_order")
            .agg(F.max("order_date").alias("last_order"), F.count_distinct("order_number").alias("total_orders"),
                 F.sum("s").alias("total_sales"), F.max("pause").alias("pause_days")))


def time_to_next_order(sales: DataFrame, as_of=None) -> DataFrame:
    """The share of waits for a next order that are longer than each number of days (a Kaplan-Meier estimate).

    Every order date of a customer up to ``as_of`` starts a wait, which ends at the next one or is still open.
    Waits are first counted by their length, so the sums over all longer waits run over days, not customers.
    """
    ref = as_of_date(as_of)
    days = buyer_activity(sales).where(F.col("order_date") <= ref).select("customer_key", "order_date").distinct()
    following = F.lead("order_date").over(in_time())
    lengths = (days.select(F.date_diff(F.coalesce(following, ref), "order_date").alias("days"),
                           following.isNotNull().alias("ended"))
               .groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("returned")))
    waiting = F.sum("n").over(Window.orderBy(F.desc("days")))
    return (lengths.select("days", waiting.alias("waiting"), "returned").where("returned > 0")
            .withColumn("still_waiting", F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days")))
            .orderBy("days"))


def monthly_buyers(sales: DataFrame) -> DataFrame:
    """One summary per month: bitmaps of the customer keys that bought in it.

    A bitmap covers 32,768 neighbouring keys in 4 KB, so the summary stays small for keys given in sequence.
    Summaries of the same month from different sales combine with ``bitmap_or_agg``.
    """
    return (buyer_activity(sales)
            .groupBy(month_start("order_date").alias("month"), F.bitmap_bucket_number("customer_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers")))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Exact number of distinct buyers from any month to any later one, from ``monthly_buyers`` alone.

    For each first month and range of keys, one pass over the later months joins their bitmaps one by one, and
    notes how many buyers each month adds.
    """
    first_months = summaries.select(F.col("month").alias("first_month")).distinct()
    periods = summaries.join(first_months, F.col("first_month") <= F.col("month"))
    so_far = Window.partitionBy("first_month", "bucket").orderBy("month")
    joined = periods.select("first_month", "bucket", "month",
                            F.bitmap_count(F.bitmap_or_agg("customers").over(so_far)).alias("n"))
    added = (joined.withColumn("added", F.col("n") - F.coalesce(F.lag("n").over(so_far), F.lit(0)))
             .groupBy("first_month", F.col("month").alias("last_month")).agg(F.sum("added").alias("added")))
    until = Window.partitionBy("first_month").orderBy("last_month")
    return (added.select("first_month", "last_month", F.sum("added").over(until).alias("total_customers"))
            .orderBy("first_month", "last_month"))
