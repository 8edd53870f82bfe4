"""Landed CSV files, stored one row per physical line, and the deliveries they form.

A delivery is one arrival of a file: the lines sharing ``(file_name, landed_at)``.
A file delivered again keeps only its earliest delivery. Line 1 of a delivery is
its header; lines that are empty once a trailing carriage return is removed
carry no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.model import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA
from starlens.sources.csv_lines import SALES_BOUNDS, parse_lines, strip_line_end

# Landed feeds: target table -> (declared schema, value bounds).
FEEDS = {
    "fact_sales": (SALES_SCHEMA, SALES_BOUNDS),
    "dim_customers": (CUSTOMERS_SCHEMA, {}),
    "dim_products": (PRODUCTS_SCHEMA, {}),
}

QUARANTINE_COLUMNS = ["feed", "file_name", "landed_at", "line_no", "line", "reason"]


def feed_lines(landed: DataFrame, feed: str) -> DataFrame:
    return landed.where(F.col("feed") == feed)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery.

    The earliest arrival per file is a small aggregate (one row per file); the
    lines are kept by a semi-join against it, so a very large file is never
    gathered into one task.
    """
    earliest = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return lines.join(earliest, ["file_name", "landed_at"], "left_semi")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than headers (line 1) and lines empty after removing a trailing carriage return."""
    return lines.where((F.col("line_no") != 1) & (strip_line_end(F.col("line")) != ""))


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Data lines of one feed parsed by the feed's schema, with a ``reason`` for malformed lines."""
    schema, bounds = FEEDS[feed]
    return parse_lines(data_lines(lines), schema, bounds=bounds)


def loaded_rows(parsed: DataFrame, feed: str) -> DataFrame:
    schema, _ = FEEDS[feed]
    return parsed.where(F.col("reason").isNull()).select(*schema.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def quarantine(landed: DataFrame) -> DataFrame:
    """Malformed data lines of every delivery of every feed, re-deliveries included."""
    parts = [rejected_lines(parse_feed(feed_lines(landed, feed), feed)) for feed in FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def shop_deliveries(landed: DataFrame) -> DataFrame:
    """What the sales feed of every shop delivered on every day, from its first delivery to the last of any shop.

    A file's shop is its name up to the first slash. Lines count for the day of the file's first delivery;
    later ones are only counted as re-deliveries. One pass parses the lines and sums them per delivery, so a
    large file is no single task's work; everything after that is as small as the list of deliveries.
    """
    feed = "fact_sales"
    lines = feed_lines(landed, feed)
    schema, bounds = FEEDS[feed]
    data = (F.col("line_no") != 1) & (strip_line_end(F.col("line")) != "")
    good = data & F.col("reason").isNull()
    deliveries = parse_lines(lines, schema, bounds=bounds).groupBy("file_name", "landed_at").agg(
        F.count_if(good).alias("loaded"), F.count_if(data & F.col("reason").isNotNull()).alias("rejected"),
        F.sum(F.when(good, F.col("sales_amount"))).alias("sales"))
    is_first = F.col("landed_at") == F.min("landed_at").over(Window.partitionBy("file_name"))
    shop = F.when(F.contains("file_name", F.lit("/")), F.substring_index("file_name", "/", 1)).otherwise("")
    first = F.col("is_first")
    days = (deliveries.withColumn("is_first", is_first)
            .groupBy(shop.alias("shop"), F.to_date("landed_at").alias("landed_date"))
            .agg(F.count_if(first).alias("new_files"), F.count_if(~first).alias("redelivered_files"),
                 F.sum(F.when(first, F.col("loaded")).otherwise(0)).alias("loaded_lines"),
                 F.sum(F.when(first, F.col("rejected")).otherwise(0)).alias("rejected_lines"),
                 F.sum(F.when(first, F.col("sales"))).alias("total_sales")))
    last_day = lines.agg(F.to_date(F.max("landed_at"))).scalar()
    calendar = days.groupBy("shop").agg(F.min("landed_date").alias("start")).select(
        "shop", F.explode(F.sequence("start", last_day)).alias("landed_date"))
    counts = ["new_files", "redelivered_files", "loaded_lines", "rejected_lines"]
    so_far = Window.partitionBy("shop").orderBy("landed_date")
    latest = F.max(F.when(F.col("new_files") > 0, F.col("landed_date"))).over(so_far)
    return (calendar.join(days, ["shop", "landed_date"], "left").fillna(0, counts)
            .select("shop", "landed_date", *counts, "total_sales", F.datediff("landed_date", latest).alias("silent_days")))
