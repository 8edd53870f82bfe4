"""Ranking jobs: top and bottom products and customers, ranked lists, Pareto shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.model import Star
from starlens.operators import measures as m
from starlens.operators import ranking as r
from starlens.operators.measures import FACT_KEY


def _product_name_revenue(star: Star) -> DataFrame:
    return m.revenue_by(star.sales, star.products, "product_key", ["product_name"])


def _customer_revenue(star: Star) -> DataFrame:
    return m.revenue_by(star.sales, star.customers, "customer_key", ["customer_key", "first_name", "last_name"])


def top_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return r.top_n(_product_name_revenue(Star.read(spark, folder)), "total_revenue", ["product_name"], n)


def top_products_ranked(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return r.top_n_ranked(_product_name_revenue(Star.read(spark, folder)), "total_revenue", ["product_name"], n,
                          "product_rank")


def bottom_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return r.top_n(_product_name_revenue(Star.read(spark, folder)), "total_revenue", ["product_name"], n,
                   descending=False)


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return r.top_n(_customer_revenue(Star.read(spark, folder)), "total_revenue",
                   ["customer_key", "first_name", "last_name"], n)


def customers_fewest_orders(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Buyers with the fewest distinct orders, counted per key before customers are joined.

    Keys without a customer form one group; its orders are counted over all of them.
    """
    star = Star.read(spark, folder)
    pairs = star.sales.select(F.col("customer_key").alias(FACT_KEY), "order_number").distinct()
    dims = star.customers.select("customer_key", "first_name", "last_name").distinct()
    counts = pairs.groupBy(FACT_KEY).agg(F.count("order_number").alias("total_orders"))
    known = counts.join(dims, F.col(FACT_KEY) == F.col("customer_key")).drop(FACT_KEY)
    unknown = (pairs.join(dims, F.col(FACT_KEY) == F.col("customer_key"), "left_anti")
               .agg(F.count_distinct("order_number").alias("total_orders"), F.count(F.lit(1)).alias("_pairs"))
               .where(F.col("_pairs") > 0).select("total_orders"))
    return r.top_n(known.unionByName(unknown, allowMissingColumns=True)
                   .select("customer_key", "first_name", "last_name", "total_orders"), "total_orders", ["customer_key", "first_name", "last_name"], n, descending=False)


def top_products_by_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    star = Star.read(spark, folder)
    totals = m.revenue_by(star.sales, star.products, "product_key", ["category", "product_name"])
    return (r.top_n_ranked(totals, "total_revenue", ["product_name"], n, "product_rank", within=["category"])
            .orderBy(F.col("category").asc_nulls_first(), "product_rank"))


def pareto_products(spark: SparkSession, folder: str, core_share: float = 0.8) -> DataFrame:
    star = Star.read(spark, folder)
    totals = m.revenue_by(star.sales, star.products, "product_key", ["product_key"], name="total_sales")
    return (r.pareto(totals, "total_sales", "product_key", core_share)
            .select("product_key", "total_sales", "sales_rank", "cumulative_sales", "cumulative_share", "is_core")
            .orderBy("sales_rank"))


_PRODUCT_NAME_REVENUE = """
SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.product_name
"""

TOP_PRODUCTS_SQL = f"""
{_PRODUCT_NAME_REVENUE}
ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST LIMIT 5
"""

TOP_PRODUCTS_RANKED_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)
                 AS INTEGER) AS product_rank
  FROM ({_PRODUCT_NAME_REVENUE})) WHERE product_rank <= 5
ORDER BY product_rank
"""

BOTTOM_PRODUCTS_SQL = f"""
{_PRODUCT_NAME_REVENUE}
ORDER BY total_revenue ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5
"""

TOP_CUSTOMERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 10
"""

CUSTOMERS_FEWEST_ORDERS_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_orders ASC, customer_key NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 3
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH t AS (
  SELECT p.category, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  GROUP BY p.category, p.product_name),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category
                                    ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)
                 AS INTEGER) AS product_rank FROM t)
SELECT * FROM r WHERE product_rank <= 3 ORDER BY category NULLS FIRST, product_rank
"""

PARETO_PRODUCTS_SQL = """
WITH t AS (
  SELECT p.product_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  GROUP BY p.product_key),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY coalesce(total_sales, 0) DESC, product_key NULLS FIRST)
                 AS INTEGER) AS sales_rank,
         CAST(sum(coalesce(total_sales, 0)) OVER (ORDER BY coalesce(total_sales, 0) DESC,
              product_key NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
              AS cumulative_sales,
         sum(coalesce(total_sales, 0)) OVER () AS whole
  FROM t)
SELECT product_key, total_sales, sales_rank, cumulative_sales,
       CASE WHEN whole <> 0 THEN cumulative_sales / whole END AS cumulative_share,
       coalesce(CASE WHEN whole <> 0 THEN (cumulative_sales - coalesce(total_sales, 0)) / whole END, 0) < 0.8
         AS is_core
FROM r ORDER BY sales_rank
"""
