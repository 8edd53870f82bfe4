"""Time-series jobs: yearly and monthly totals, running totals, moving averages, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import int_avg
from starlens.model import Star, read_table
from starlens.operators import trends as t


def _sales(spark, folder):
    return read_table(spark, folder, "fact_sales")


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return t.by_period(_sales(spark, folder), "year", t.sales_measures())


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return t.by_period(_sales(spark, folder), "year_month", t.sales_measures())


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return t.by_period(_sales(spark, folder), "month", t.sales_measures())


def _monthly_sales(spark, folder) -> DataFrame:
    return t.monthly(_sales(spark, folder), F.sum("sales_amount").alias("total_sales"))


def running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return t.cumulative(_monthly_sales(spark, folder), "order_date", "total_sales", "running_total_sales")


def running_sales_month_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Running total partitioned by the month itself, so it restarts every month and equals the month's total."""
    return t.cumulative(_monthly_sales(spark, folder), "order_date", "total_sales", "running_total_sales",
                        reset=F.col("order_date"))


def running_sales_year_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date running total of monthly revenue."""
    return t.cumulative(_monthly_sales(spark, folder), "order_date", "total_sales", "running_total_sales",
                        reset=F.year("order_date"))


def moving_average_price(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue and the cumulative mean of monthly mean prices, both truncated as whole numbers."""
    months = t.monthly(_sales(spark, folder), F.sum("sales_amount").alias("total_sales"),
                       int_avg("price").alias("_avg_price"))
    out = t.cumulative(months, "order_date", "total_sales", "running_total_sales")
    out = t.running_mean_of_means(out, "order_date", "_avg_price", "moving_average_price")
    return out.select("order_date", "total_sales", "running_total_sales", "moving_average_price")


def _yearly_comparison(star: Star, entity: str) -> DataFrame:
    products = star.products.select(F.col("product_key").alias("_pk"), entity)
    lines = star.dated_sales.join(products, F.col("product_key") == F.col("_pk"), "left")
    totals = (lines.groupBy(F.year("order_date").alias("order_year"), entity)
              .agg(F.sum("sales_amount").alias("current_sales")))
    return (t.compare_periods(totals, entity, "order_year", "current_sales")
            .orderBy(F.col(entity).asc_nulls_first(), "order_year"))


def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _yearly_comparison(Star.read(spark, folder), "product_name")


def category_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _yearly_comparison(Star.read(spark, folder), "category")


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return (t.year_over_year(_monthly_sales(spark, folder))
            .select("order_date", "total_sales", "previous_year_sales", "change_pct").orderBy("order_date"))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return t.shipping_lead_times(_sales(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.read(spark, folder)
    return t.revenue_change_drivers(star.sales, star.products)


_MEASURES = """CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity"""

_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"

SALES_BY_YEAR_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, {_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SALES_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       {_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS order_date, {_MEASURES}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_MONTHLY = f"""
SELECT {_MONTH} AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       sum(price) // nullif(count(price), 0) AS avg_price
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

RUNNING_SALES_SQL = f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM ({_MONTHLY})
"""

RUNNING_SALES_MONTH_RESET_SQL = f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY order_date ORDER BY order_date) AS BIGINT) AS running_total_sales
FROM ({_MONTHLY})
"""

RUNNING_SALES_YEAR_RESET_SQL = f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_date) ORDER BY order_date) AS BIGINT)
         AS running_total_sales
FROM ({_MONTHLY})
"""

MOVING_AVERAGE_PRICE_SQL = f"""
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(sum(avg_price) OVER (ORDER BY order_date) // nullif(count(avg_price) OVER (ORDER BY order_date), 0)
            AS BIGINT) AS moving_average_price
FROM ({_MONTHLY})
"""

_YEARLY = """
WITH y AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.{entity},
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT *, CAST(sum(current_sales) OVER (PARTITION BY {entity}) //
                 nullif(count(current_sales) OVER (PARTITION BY {entity}), 0) AS BIGINT) AS average_sales,
         lag(current_sales) OVER (PARTITION BY {entity} ORDER BY order_year) AS previous_year_sales
  FROM y)
SELECT order_year, {entity}, current_sales, average_sales,
       current_sales - average_sales AS diff_avg,
       CASE WHEN current_sales - average_sales > 0 THEN 'Above Average'
            WHEN current_sales - average_sales < 0 THEN 'Below Average' ELSE 'Average' END AS average_change,
       previous_year_sales,
       current_sales - previous_year_sales AS previous_year_difference,
       CASE WHEN current_sales - previous_year_sales > 0 THEN 'Increase'
            WHEN current_sales - previous_year_sales < 0 THEN 'Decrease' ELSE 'No Change' END
         AS previous_year_change
FROM c ORDER BY {entity} NULLS FIRST, order_year
"""

PRODUCT_YEARLY_PERFORMANCE_SQL = _YEARLY.format(entity="product_name")

CATEGORY_YEARLY_PERFORMANCE_SQL = _YEARLY.format(entity="category")

SALES_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT a.order_date, a.total_sales, b.total_sales AS previous_year_sales,
       CASE WHEN b.total_sales <> 0 THEN (a.total_sales - b.total_sales) * 100.0 / b.total_sales END
         AS change_pct
FROM m a LEFT JOIN m b ON b.order_date = CAST(a.order_date - INTERVAL 1 YEAR AS DATE)
ORDER BY a.order_date
"""

SHIPPING_LEAD_TIMES_SQL = f"""
SELECT {_MONTH} AS order_date,
       CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(shipping_date) AS BIGINT) AS shipped_lines,
       avg(shipping_date - order_date) AS avg_lead_days,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_lead_days,
       CAST(count(*) FILTER (WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL
                             AND due_date < shipping_date) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE shipping_date < order_date) AS BIGINT) AS early_anomalies
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH t AS (
  SELECT year(f.order_date) AS y, p.category AS c, f.product_key AS k,
         coalesce(sum(f.sales_amount), 0) AS s, coalesce(sum(f.quantity), 0) AS q
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT y, c FROM t),
spans AS (SELECT n.y, n.c FROM years n JOIN years b ON b.y = n.y - 1 AND b.c IS NOT DISTINCT FROM n.c),
keys AS (SELECT DISTINCT spans.y, spans.c, t.k FROM spans JOIN t
         ON t.c IS NOT DISTINCT FROM spans.c AND t.y BETWEEN spans.y - 1 AND spans.y),
x AS (
  SELECT keys.y, keys.c, coalesce(n.s, 0) AS s1, coalesce(n.q, 0) AS q1, coalesce(b.s, 0) AS s0, coalesce(b.q, 0) AS q0
  FROM keys
  LEFT JOIN t n ON n.y = keys.y AND n.c IS NOT DISTINCT FROM keys.c AND n.k IS NOT DISTINCT FROM keys.k
  LEFT JOIN t b ON b.y = keys.y - 1 AND b.c IS NOT DISTINCT FROM keys.c AND b.k IS NOT DISTINCT FROM keys.k)
SELECT CAST(y AS INTEGER) AS order_year, c AS category, CAST(sum(s1 - s0) AS BIGINT) AS sales_change,
       round(coalesce(sum((s1 / q1 - s0 / q0) * q1) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS price_effect,
       round(coalesce(sum((q1 - q0) * (s0 / q0)) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS quantity_effect,
       CAST(coalesce(sum(s1 - s0) FILTER (q0 <= 0 OR q1 <= 0), 0) AS BIGINT) AS range_effect
FROM x GROUP BY ALL
"""
