"""Customer versions over time, and facts read with the customer data of their day.

A version of a customer is valid from one landed change to the next. The rows of the customer dimension are the
opening versions, valid from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.model import CUSTOMERS_SCHEMA

VALUES = [name for name in CUSTOMERS_SCHEMA.names if name != "customer_key"]


def customer_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every customer, with ``valid_from`` (NULL: always) and ``valid_to`` (NULL: still open).

    ``changes`` are typed change lines with ``landed_at``, ``line_no`` and ``file_name``; of a key's lines that
    landed together, the last counts. A change closes all open versions of its key, which may be several at
    first, since dimension keys repeat. A change that alters nothing gives no version. Rows without a key
    are never closed.
    """
    order = F.struct("line_no", "file_name", *VALUES)
    landed = (changes.groupBy("customer_key", "landed_at").agg(F.max(order).alias("last"))
              .select("customer_key", "landed_at", F.struct(*[f"last.{c}" for c in VALUES]).alias("row")))
    opening = customers.select(*CUSTOMERS_SCHEMA.names).distinct()
    # A first change can only be without effect where the key has a single opening version.
    single = (opening.join(landed.select("customer_key").distinct(), "customer_key", "left_semi")
              .groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*VALUES)).alias("opening"))
              .where("n = 1").drop("n"))
    in_time = Window.partitionBy("customer_key").orderBy("landed_at")
    effective = (landed.join(single, "customer_key", "left")
                 .withColumn("before", F.coalesce(F.lag("row").over(in_time), "opening"))
                 .where(~F.col("row").eqNullSafe(F.col("before"))))
    changed = effective.select("customer_key", "row.*", F.col("landed_at").alias("valid_from"),
                               F.lead("landed_at").over(in_time).alias("valid_to"))
    closing = effective.groupBy("customer_key").agg(F.min("landed_at").alias("valid_to"))
    unknown = F.lit(None).cast("timestamp_ntz").alias("valid_from")
    return (opening.join(closing, "customer_key", "left").select(*CUSTOMERS_SCHEMA.names, unknown, "valid_to")
            .unionByName(changed))


def with_versions(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Every sale with the customer columns and ``valid_from`` of each version valid at the start of its order date.

    The version in force is looked up once for each customer and day, in one pass over the days and changes of
    a customer in order of time. So a customer with very many sales is no more work there than the calendar has
    days, and the sales themselves are joined by customer and day. Sales without a valid version, key or date
    keep NULL there.
    """
    datable = F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()
    days = sales.where(datable).select("customer_key", "order_date").distinct()
    changes = versions.where(F.col("customer_key").isNotNull() & F.col("valid_from").isNotNull())
    timeline = days.select("customer_key", "order_date", F.col("order_date").cast("timestamp_ntz").alias("at")).unionByName(
        changes.select("customer_key", F.col("valid_from").alias("at"), F.col("valid_from")), allowMissingColumns=True)
    # Rows of the same moment are peers, so a change at midnight counts for the day that begins.
    so_far = Window.partitionBy("customer_key").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = (timeline.withColumn("in_force", F.max("valid_from").over(so_far)).where(F.col("order_date").isNotNull())
                .select(F.col("customer_key").alias("_key"), F.col("order_date").alias("_day"), "in_force"))
    of_day = versions.join(in_force, (F.col("customer_key") == F.col("_key"))
                           & F.col("valid_from").eqNullSafe(F.col("in_force"))).select("_key", "_day", *VALUES, "valid_from")
    joined = (sales.where(datable).join(of_day, (F.col("customer_key") == F.col("_key"))
                                        & (F.col("order_date") == F.col("_day")), "left").drop("_key", "_day"))
    return joined.unionByName(sales.where(~datable), allowMissingColumns=True)
