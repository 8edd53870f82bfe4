"""The sales star: two dimensions and one fact table.

Every column is nullable and no key is declared unique, so a fact row may point
at no dimension row (an orphan) and a dimension key may repeat, which multiplies
the fact rows it joins. The analyses keep both effects visible rather than
cleaning them away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, ShortType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS_SCHEMA = _schema(
    ("customer_key", LongType()), ("customer_id", LongType()), ("customer_number", StringType()),
    ("first_name", StringType()), ("last_name", StringType()), ("country", StringType()),
    ("marital_status", StringType()), ("gender", StringType()), ("birthdate", DateType()),
    ("create_date", DateType()),
)

PRODUCTS_SCHEMA = _schema(
    ("product_key", LongType()), ("product_id", LongType()), ("product_number", StringType()),
    ("product_name", StringType()), ("category_id", StringType()), ("category", StringType()),
    ("subcategory", StringType()), ("maintenance", StringType()), ("cost", IntegerType()),
    ("product_line", StringType()), ("start_date", DateType()),
)

SALES_SCHEMA = _schema(
    ("order_number", StringType()), ("product_key", LongType()), ("customer_key", LongType()),
    ("order_date", DateType()), ("shipping_date", DateType()), ("due_date", DateType()),
    ("sales_amount", IntegerType()), ("quantity", ShortType()), ("price", IntegerType()),
)

LANDED_LINES_SCHEMA = _schema(
    ("feed", StringType()), ("file_name", StringType()), ("landed_at", TimestampNTZType()),
    ("line_no", IntegerType()), ("line", StringType()),
)

# Star tables by name, in the order they are listed and profiled.
STAR_SCHEMAS = {
    "dim_customers": CUSTOMERS_SCHEMA,
    "dim_products": PRODUCTS_SCHEMA,
    "fact_sales": SALES_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``, typed by its declared schema when it has one."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = STAR_SCHEMAS.get(name) or (LANDED_LINES_SCHEMA if name == "landed_lines" else None)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Star:
    """The three star tables as DataFrames."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Star:
        return cls(sales=read_table(spark, folder, "fact_sales"),
                   customers=read_table(spark, folder, "dim_customers"),
                   products=read_table(spark, folder, "dim_products"))

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.customers, "dim_products": self.products, "fact_sales": self.sales}

    @property
    def dated_sales(self) -> DataFrame:
        return self.sales.where(F.col("order_date").isNotNull())
