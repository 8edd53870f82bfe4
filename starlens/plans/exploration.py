"""Exploration jobs over a folder of star tables: profiles, dimension members and date ranges.

Every job takes a Spark session and the folder holding ``fact_sales.parquet``,
``dim_customers.parquet`` and ``dim_products.parquet``, and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables of those names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.model import STAR_SCHEMAS, Star, read_table
from starlens.operators import explore


PROFILE_COLUMNS_SCHEMA = ("table_name string, column_name string, ordinal_position int, data_type string, "
                          "is_nullable string, null_count bigint")


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The three star tables with their row counts."""
    return explore.profile_tables(Star.read(spark, folder).tables())


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every star table: position, type, nullability and NULL count."""
    return explore.profile_columns(Star.read(spark, folder).tables())


def profile_table_columns(spark: SparkSession, folder: str, table_name: str = "dim_customers") -> DataFrame:
    """The column profile of one star table, scanning only that table; an unknown name gives no rows."""
    if table_name not in STAR_SCHEMAS:
        return spark.createDataFrame([], PROFILE_COLUMNS_SCHEMA)
    return explore.profile_columns({table_name: read_table(spark, folder, table_name)})


def profile_column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct count, smallest and largest value and empty strings of every star column."""
    return explore.profile_column_values(Star.read(spark, folder).tables())


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return explore.members(read_table(spark, folder, "dim_customers"), ["country"])


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return explore.members(read_table(spark, folder, "dim_products"), ["category"])


def distinct_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    return explore.members(read_table(spark, folder, "dim_products"), ["category", "subcategory"], sort=True)


def product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return explore.members(read_table(spark, folder, "dim_products"),
                           ["category", "subcategory", "product_name"], sort=True)


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return explore.date_range(read_table(spark, folder, "fact_sales"), "order_date",
                              "first_order_date", "last_order_date", "order_range_in_years")


def customer_age_range(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return explore.age_range(read_table(spark, folder, "dim_customers"), as_of)


def _profile_columns_sql(tables=tuple(STAR_SCHEMAS)) -> str:
    parts = []
    for table in tables:
        for pos, f in enumerate(STAR_SCHEMAS[table].fields, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {pos} AS ordinal_position, "
                f"'{f.dataType.simpleString()}' AS data_type, 'YES' AS is_nullable, "
                f"CAST(count(*) - count({f.name}) AS BIGINT) AS null_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _profile_values_sql() -> str:
    parts = []
    for table, schema in STAR_SCHEMAS.items():
        for f in schema.fields:
            text = f.dataType.simpleString() == "string"
            empty = f"CAST(count(*) FILTER (WHERE {f.name} = '') AS BIGINT)" if text else "CAST(0 AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"CAST(count(DISTINCT {f.name}) AS BIGINT) AS distinct_count, "
                f"CAST(min({f.name}) AS VARCHAR) AS min_value, CAST(max({f.name}) AS VARCHAR) AS max_value, "
                f"{empty} AS empty_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = """
SELECT 'gold' AS table_schema, 'dim_customers' AS table_name, 'BASE TABLE' AS table_type,
       CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL
SELECT 'gold', 'dim_products', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'gold', 'fact_sales', 'BASE TABLE', CAST(count(*) AS BIGINT) FROM fact_sales
"""

PROFILE_COLUMNS_SQL = _profile_columns_sql()

PROFILE_TABLE_COLUMNS_SQL = _profile_columns_sql(("dim_customers",))

PROFILE_COLUMN_VALUES_SQL = _profile_values_sql()

DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM dim_products"

DISTINCT_SUBCATEGORIES_SQL = """
SELECT DISTINCT category, subcategory FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST
"""

PRODUCT_HIERARCHY_SQL = """
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST
"""

ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS order_range_in_years
FROM fact_sales
"""

CUSTOMER_AGE_RANGE_SQL = """
SELECT min(birthdate) AS oldest_birthdate,
       CAST(year(current_date) - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate,
       CAST(year(current_date) - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
"""
