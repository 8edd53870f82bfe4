"""Load-quality jobs: repeated sales lines, repeated dimension keys, orphans and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.model import Star, read_table
from starlens.operators import quality as q


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_rows(read_table(spark, folder, "fact_sales"))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_dimension_keys(Star.read(spark, folder))


def fact_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return q.fact_quality_checks(read_table(spark, folder, "fact_sales"))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return q.orphan_sales(Star.read(spark, folder))


DUPLICATE_SALES_LINES_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       CAST(count(*) AS BIGINT) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'customer' AS dimension, customer_key AS key_value, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM dim_customers GROUP BY ALL) WHERE customer_key IS NOT NULL
GROUP BY customer_key HAVING sum(n) > 1
UNION ALL
SELECT 'product', product_key, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM dim_products GROUP BY ALL) WHERE product_key IS NOT NULL
GROUP BY product_key HAVING sum(n) > 1
"""

FACT_QUALITY_CHECKS_SQL = """
SELECT 'null_order_date' AS rule, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS failing_rows
FROM fact_sales
UNION ALL SELECT 'null_customer_key', CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'null_product_key', CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'null_sales_amount', CAST(count(*) FILTER (WHERE sales_amount IS NULL) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'zero_quantity', CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'amount_mismatch', CAST(count(*) FILTER (
    WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
      AND CAST(sales_amount AS BIGINT) <> CAST(quantity AS BIGINT) * price) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'ship_before_order', CAST(count(*) FILTER (WHERE shipping_date < order_date) AS BIGINT)
FROM fact_sales
"""

ORPHAN_SALES_SQL = """
WITH n AS (SELECT count(*) AS all_rows FROM fact_sales),
oc AS (
  SELECT 'customer' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows,
         CAST(count(DISTINCT f.customer_key) AS BIGINT) AS orphan_keys,
         CAST(sum(f.sales_amount) AS BIGINT) AS orphan_sales
  FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)),
op AS (
  SELECT 'product' AS dimension, CAST(count(*) AS BIGINT), CAST(count(DISTINCT f.product_key) AS BIGINT),
         CAST(sum(f.sales_amount) AS BIGINT)
  FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key))
SELECT o.*, o.orphan_rows / n.all_rows AS share_of_rows
FROM (SELECT * FROM oc UNION ALL SELECT * FROM op) o, n
WHERE o.orphan_rows > 0
"""
