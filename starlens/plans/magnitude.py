"""Measure jobs: headline totals, breakdowns by a dimension, shares of the total and roll-ups.

Each job takes a Spark session and the folder of star tables and returns a lazy
DataFrame. Breakdowns by a customer or product attribute aggregate the sales
lines per key before joining the dimension (see ``starlens.operators.measures``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import int_avg
from starlens.model import Star, read_table
from starlens.operators import measures as m
from starlens.operators.measures import FACT_KEY


def _sales(spark, folder):
    return read_table(spark, folder, "fact_sales")


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).agg(F.sum("sales_amount").alias("total_sales"))


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).agg(F.sum("quantity").alias("total_quantity"))


def avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).agg(int_avg("price").alias("avg_price"))


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).agg(F.count_distinct("order_number").alias("total_orders"))


def total_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_products").agg(F.count_distinct("product_name").alias("total_products"))


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_customers").agg(F.count("customer_key").alias("total_customers"))


def ordering_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _sales(spark, folder).agg(F.count_distinct("customer_key").alias("total_customers"))


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return m.key_metrics(Star.read(spark, folder))


def _count_by(df: DataFrame, by: str, key: str, name: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(key).alias(name)).orderBy(F.col(name).desc())


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return _count_by(read_table(spark, folder, "dim_customers"), "country", "customer_key", "total_customers")


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return _count_by(read_table(spark, folder, "dim_customers"), "gender", "customer_key", "total_customers")


def products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return _count_by(read_table(spark, folder, "dim_products"), "category", "product_key", "total_products")


def avg_cost_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "dim_products").groupBy("category")
            .agg(int_avg("cost").alias("average_cost"))
            .orderBy(F.col("average_cost").desc_nulls_last()))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return (m.revenue_by(star.sales, star.products, "product_key", ["category"])
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return (m.revenue_by(star.sales, star.customers, "customer_key", ["customer_key", "first_name", "last_name"])
            .orderBy(F.col("total_revenue").desc_nulls_last()))


def items_sold_by_country(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return (m.revenue_by(star.sales, star.customers, "customer_key", ["country"], "quantity", "total_sold_items")
            .orderBy(F.col("total_sold_items").desc_nulls_last()))


def category_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    totals = m.revenue_by(star.sales, star.products, "product_key", ["category"], name="total_sales")
    return (m.share_of_total(totals, "total_sales", "overall_sales", "percentage_of_total")
            .orderBy(F.col("total_sales").desc_nulls_last()))


def country_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    totals = m.revenue_by(star.sales, star.customers, "customer_key", ["country"], name="total_sales")
    return (m.share_of_total(totals, "total_sales", "overall_sales", "percentage_of_total")
            .orderBy(F.col("total_sales").desc_nulls_last()))


def subcategory_share_in_category(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    totals = m.revenue_by(star.sales, star.products, "product_key", ["category", "subcategory"], name="total_sales")
    with_whole = totals.withColumn("category_sales", F.sum("total_sales").over(Window.partitionBy("category")))
    return (with_whole.withColumn("share_in_category", m.share_fraction("total_sales", "category_sales"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("total_sales").desc_nulls_last()))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit and margin of every sold product, from its sales lines and unit cost."""
    return m.margins_by_product(Star.read(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return m.revenue_rollup(Star.read(spark, folder))


def revenue_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dated revenue, units and orders per (order_year, category); the catalogue is small enough to broadcast."""
    star = Star.read(spark, folder)
    products = star.products.select(F.col("product_key").alias("_pk"), "category")
    lines = star.dated_sales.join(products, F.col("product_key") == F.col("_pk"), "left")
    return (lines.groupBy(F.year("order_date").alias("order_year"), "category")
            .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                 F.count_distinct("order_number").alias("total_orders"))
            .orderBy("order_year", F.col("category").asc_nulls_first()))


def revenue_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dated revenue, units and distinct buyers per (order_year, country), via a per-(key, year) aggregate."""
    star = Star.read(spark, folder)
    keyed = m.keyed_totals(star.dated_sales, "customer_key", ["sales_amount", "quantity"],
                           by=[F.year("order_date").alias("order_year")])
    dims = star.customers.select("customer_key", "country")
    joined = keyed.join(dims, F.col(FACT_KEY) == F.col("customer_key"), "left")
    return (joined.groupBy("order_year", "country")
            .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                 F.count_distinct(FACT_KEY).alias("total_customers"))
            .orderBy("order_year", F.col("country").asc_nulls_first()))


TOTAL_SALES_SQL = "SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales"

TOTAL_QUANTITY_SQL = "SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales"

AVG_PRICE_SQL = "SELECT CAST(sum(price) // nullif(count(price), 0) AS BIGINT) AS avg_price FROM fact_sales"

TOTAL_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders FROM fact_sales"

TOTAL_PRODUCTS_SQL = "SELECT CAST(count(DISTINCT product_name) AS BIGINT) AS total_products FROM dim_products"

TOTAL_CUSTOMERS_SQL = "SELECT CAST(count(customer_key) AS BIGINT) AS total_customers FROM dim_customers"

ORDERING_CUSTOMERS_SQL = "SELECT CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers FROM fact_sales"

KEY_METRICS_SQL = """
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(sum(price) // nullif(count(price), 0) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total No. of Orders', CAST(count(DISTINCT order_number) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'Total No. of Products', CAST(count(DISTINCT product_name) AS BIGINT) FROM dim_products
UNION ALL SELECT 'Total No. of Customers', CAST(count(customer_key) AS BIGINT) FROM dim_customers
"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM dim_customers GROUP BY country ORDER BY total_customers DESC
"""

CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, CAST(count(customer_key) AS BIGINT) AS total_customers
FROM dim_customers GROUP BY gender ORDER BY total_customers DESC
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY category ORDER BY total_products DESC
"""

AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(cost) // nullif(count(cost), 0) AS BIGINT) AS average_cost
FROM dim_products GROUP BY category ORDER BY average_cost DESC NULLS LAST
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.category ORDER BY total_revenue DESC NULLS LAST
"""

REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC NULLS LAST
"""

ITEMS_SOLD_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.country ORDER BY total_sold_items DESC NULLS LAST
"""

_PERCENT = "rtrim(rtrim(printf('%.2f', round(total_sales * 100.0 / overall_sales, 2)), '0'), '.') || '%'"

CATEGORY_SALES_SHARE_SQL = f"""
WITH t AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  GROUP BY p.category),
w AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM t)
SELECT category, total_sales, overall_sales,
       CASE WHEN overall_sales <> 0 AND total_sales IS NOT NULL THEN {_PERCENT} END AS percentage_of_total
FROM w ORDER BY total_sales DESC NULLS LAST
"""

COUNTRY_SALES_SHARE_SQL = f"""
WITH t AS (
  SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
  GROUP BY c.country),
w AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM t)
SELECT country, total_sales, overall_sales,
       CASE WHEN overall_sales <> 0 AND total_sales IS NOT NULL THEN {_PERCENT} END AS percentage_of_total
FROM w ORDER BY total_sales DESC NULLS LAST
"""

SUBCATEGORY_SHARE_IN_CATEGORY_SQL = """
WITH t AS (
  SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  GROUP BY p.category, p.subcategory),
w AS (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY category) AS BIGINT) AS category_sales FROM t)
SELECT category, subcategory, total_sales, category_sales,
       CASE WHEN category_sales <> 0 THEN CAST(total_sales AS DOUBLE) / category_sales END AS share_in_category
FROM w ORDER BY category NULLS FIRST, total_sales DESC NULLS LAST
"""

REVENUE_ROLLUP_SQL = """
SELECT CASE GROUPING(p.category, p.subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
            ELSE 'total' END AS grouping_level,
       p.category, p.subcategory,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY ROLLUP (p.category, p.subcategory)
"""

REVENUE_BY_CATEGORY_YEAR_SQL = """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

REVENUE_BY_COUNTRY_YEAR_SQL = """
SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""

PRODUCT_MARGINS_SQL = """
WITH lines AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost AS product_cost, f.sales_amount, f.quantity,
         f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND p.cost IS NOT NULL AS costed
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key)
SELECT product_key, product_name, category, subcategory, product_cost,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_amount) FILTER (costed) AS BIGINT) AS costed_sales,
       CAST(sum(quantity * product_cost) FILTER (costed) AS BIGINT) AS total_cost,
       CAST(sum(sales_amount - quantity * product_cost) FILTER (costed) AS BIGINT) AS gross_profit,
       CAST(sum(sales_amount - quantity * product_cost) FILTER (costed) AS DOUBLE)
         / nullif(sum(sales_amount) FILTER (costed), 0) AS margin
FROM lines GROUP BY ALL
"""
