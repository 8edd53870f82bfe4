"""Data-quality checks of the star: repeated rows, repeated keys, orphans and broken lines.

Each check is one grouped aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.parts import in_parts
from starlens.model import Star


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies (NULLs compare equal).

    Most rows occur once, so counting them before they are dealt out would only fill each task's memory.
    """
    return in_parts(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)


def repeated_keys(df: DataFrame, key: str, dimension: str) -> DataFrame:
    """Non-NULL keys found in two or more rows, with their row count and number of distinct row versions."""
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("row_count") > 1)
            .select(F.lit(dimension).alias("dimension"), "key_value", "row_count", "versions"))


def duplicate_dimension_keys(star: Star) -> DataFrame:
    return (repeated_keys(star.customers, "customer_key", "customer")
            .unionByName(repeated_keys(star.products, "product_key", "product")))


# Consistency rules of a sales line, in report order: (rule name, condition of a failing row).
def fact_rules() -> list[tuple[str, object]]:
    c = F.col
    return [
        ("null_order_date", c("order_date").isNull()),
        ("null_customer_key", c("customer_key").isNull()),
        ("null_product_key", c("product_key").isNull()),
        ("null_sales_amount", c("sales_amount").isNull()),
        ("zero_quantity", c("quantity") == 0),
        ("amount_mismatch", c("sales_amount").isNotNull() & c("quantity").isNotNull() & c("price").isNotNull()
         & (c("sales_amount").cast("long") != c("quantity").cast("long") * c("price").cast("long"))),
        ("ship_before_order", c("shipping_date") < c("order_date")),
    ]


def fact_quality_checks(sales: DataFrame) -> DataFrame:
    """Failing rows per rule, every rule listed even with no failures, in one scan."""
    rules = fact_rules()
    wide = sales.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    return wide.unpivot([], [name for name, _ in rules], "rule", "failing_rows")


def orphans(sales: DataFrame, dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Fact rows whose key has no dimension row (NULL keys included), their distinct keys and revenue.

    Works on a per-key aggregate of the fact table, so the dimension join sees one
    row per key; the share uses the total row count of that same aggregate.
    """
    keyed = sales.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"),
                                                      F.sum("sales_amount").alias("_sales"))
    known = dim.where(F.col(key).isNotNull()).select(F.col(key).alias("_known")).distinct()
    marked = keyed.join(known, F.col("_k") == F.col("_known"), "left")
    orphan = F.col("_known").isNull()
    return (marked.agg(F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"),
                       F.count(F.when(orphan, F.col("_k"))).alias("orphan_keys"),
                       F.sum(F.when(orphan, F.col("_sales"))).alias("orphan_sales"),
                       F.sum("_rows").alias("_all"))
            .where(F.col("orphan_rows") > 0)
            .select(F.lit(dimension).alias("dimension"), "orphan_rows", "orphan_keys", "orphan_sales",
                    (F.col("orphan_rows") / F.col("_all")).alias("share_of_rows")))


def orphan_sales(star: Star) -> DataFrame:
    return (orphans(star.sales, star.customers, "customer_key", "customer")
            .unionByName(orphans(star.sales, star.products, "product_key", "product")))
