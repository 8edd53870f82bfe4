"""Erasure of the personal data of customers who have long been inactive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import as_of_date
from starlens.model import Star

PERSONAL = ["customer_id", "customer_number", "first_name", "last_name", "marital_status", "birthdate"]


def expired_keys(star: Star, as_of=None, years: int = 3) -> DataFrame:
    """Dimension keys whose last order and creation lie more than ``years`` before ``as_of``.

    NULL keys and keys without any date never expire. Both tables are reduced to one date per key first.
    """
    ordered = star.sales.groupBy(F.col("customer_key").alias("_key")).agg(F.max("order_date").alias("ordered"))
    created = star.customers.groupBy("customer_key").agg(F.max("create_date").alias("created"))
    limit = F.add_months(as_of_date(as_of), -12 * years)
    return (created.join(ordered, F.col("customer_key") == F.col("_key"), "left")
            .where(F.col("customer_key").isNotNull() & (F.greatest("ordered", "created") < limit)).select("customer_key"))


def without_personal_data(customers: DataFrame, expired: DataFrame) -> DataFrame:
    """All customer rows, with NULL in the personal columns of expired keys."""
    marked = customers.join(expired.select(F.col("customer_key").alias("_key")), F.col("customer_key") == F.col("_key"), "left")
    return marked.select(*[F.when(F.col("_key").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                           for c in customers.columns])


def without_expired_lines(landed: DataFrame, expired: DataFrame) -> DataFrame:
    """Landed lines without the customer lines, also malformed ones, whose first field is an expired key."""
    field = F.regexp_extract("line", r'^"?(-?[0-9]+)"?(?:,|\r?\z)', 1)
    is_data = (F.col("feed") == "dim_customers") & (F.col("line_no") != 1)
    keyed = landed.withColumn("_key", F.when(is_data, field.try_cast("long")))
    # Lines without a key don't move.
    kept = keyed.where(F.col("_key").isNotNull()).join(
        expired.select(F.col("customer_key").alias("_key")), "_key", "left_anti")
    return kept.unionByName(keyed.where(F.col("_key").isNull())).drop("_key")
