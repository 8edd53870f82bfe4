"""Advanced analyses: order-value bands, basket analysis and approximate answers for large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import band
from starlens.model import read_table
from starlens.operators import baskets, sketches

# Order-value bands: (lowest value of the band, label), checked from the top.
ORDER_VALUE_BANDS = [
    (5000, "5000+"),
    (2000, "2000-4999"),
    (500, "500-1999"),
    (100, "100-499"),
]


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their revenue per order-value band; an order's value is the sum of its lines."""
    orders = (read_table(spark, folder, "fact_sales").where(F.col("order_number").isNotNull())
              .groupBy("order_number").agg(F.sum("sales_amount").alias("value")))
    v = F.col("value")
    label = band([(v.isNull(), "Unknown")] + [(v >= low, name) for low, name in ORDER_VALUE_BANDS],
                 "Below 100")
    return (orders.groupBy(label.alias("value_band"))
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("value").alias("total_sales"))
            .orderBy(F.col("total_orders").desc()))


def product_pairs_in_orders(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    return baskets.product_pairs(read_table(spark, folder, "fact_sales"), min_orders)


def frequent_product_sets(spark: SparkSession, folder: str, min_support: float = 0.005) -> DataFrame:
    return baskets.frequent_sets(read_table(spark, folder, "fact_sales"), min_support)


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_customers_by_month(read_table(spark, folder, "fact_sales"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.order_value_quantiles(read_table(spark, folder, "fact_sales"))


def approx_top_products(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    return sketches.heavy_hitters(read_table(spark, folder, "fact_sales"), "product_key", phi)


def basket_rules(spark: SparkSession, folder: str, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Association rules between products bought in one order, with support, confidence and lift."""
    return baskets.association_rules(read_table(spark, folder, "fact_sales"), min_support, min_confidence)


ORDER_VALUE_BANDS_SQL = """
WITH o AS (SELECT order_number, sum(sales_amount) AS value FROM fact_sales
           WHERE order_number IS NOT NULL GROUP BY order_number)
SELECT CASE WHEN value IS NULL THEN 'Unknown' WHEN value >= 5000 THEN '5000+' WHEN value >= 2000 THEN '2000-4999'
            WHEN value >= 500 THEN '500-1999' WHEN value >= 100 THEN '100-499' ELSE 'Below 100' END AS value_band,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(value) AS BIGINT) AS total_sales
FROM o GROUP BY 1 ORDER BY total_orders DESC
"""

PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH i AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT count(DISTINCT order_number) AS n FROM fact_sales),
c AS (SELECT product_key, count(*) AS orders FROM i GROUP BY 1),
p AS (SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS orders_together
      FROM i a JOIN i b ON a.order_number = b.order_number AND a.product_key < b.product_key
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_key_a, p.product_key_b, CAST(p.orders_together AS BIGINT) AS orders_together,
       CAST(ca.orders AS BIGINT) AS orders_a, CAST(cb.orders AS BIGINT) AS orders_b,
       p.orders_together / n.n AS support,
       p.orders_together / ca.orders AS confidence_a_b,
       p.orders_together * n.n / (ca.orders * cb.orders) AS lift
FROM p JOIN c ca ON ca.product_key = p.product_key_a JOIN c cb ON cb.product_key = p.product_key_b, n
"""
