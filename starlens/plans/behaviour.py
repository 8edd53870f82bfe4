"""Buying behaviour: episodes, waits, sequences, suggestions, buyers of any period, and who is the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.model import read_table
from starlens.operators import identities, rhythm, suggestions
from starlens.session import new_run_folder
from starlens.sources.warehouse import Warehouse


def buying_episodes(spark: SparkSession, folder: str, max_gap_days: int = 30) -> DataFrame:
    return rhythm.buying_episodes(read_table(spark, folder, "fact_sales"), max_gap_days)


def time_to_next_order(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return rhythm.time_to_next_order(read_table(spark, folder, "fact_sales"), as_of)


def customers_by_period(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Store a summary of each month's buyers, and answer every span of months from the summaries."""
    publication = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse")).begin()
    summaries = publication.write("monthly_buyers", rhythm.monthly_buyers(read_table(spark, folder, "fact_sales")))
    publication.commit()
    return rhythm.buyers_by_period(summaries)


def purchase_sequences(spark: SparkSession, folder: str, min_support: float = 0.05) -> DataFrame:
    return suggestions.purchase_sequences(read_table(spark, folder, "fact_sales"), min_support)


def recommend_products(spark: SparkSession, folder: str, as_of=None, n: int = 5) -> DataFrame:
    return suggestions.suggest_products(read_table(spark, folder, "fact_sales"),
                                        read_table(spark, folder, "dim_products"), as_of, n)


def customer_identities(spark: SparkSession, folder: str, max_edits: int = 1) -> DataFrame:
    return identities.same_person(read_table(spark, folder, "dim_customers"), max_edits)


_DATED_BUYERS = "SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL"

BUYING_EPISODES_SQL = f"""
WITH s AS ({_DATED_BUYERS}),
d AS (SELECT DISTINCT customer_key, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS pause
      FROM (SELECT DISTINCT customer_key, order_date FROM s)),
e AS (SELECT *, count(*) FILTER (WHERE pause > 30) OVER (PARTITION BY customer_key ORDER BY order_date) AS nth FROM d)
SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_number) AS total_orders, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(max(pause) FILTER (WHERE pause > 30) AS INTEGER) AS pause_days
FROM s JOIN e USING (customer_key, order_date) GROUP BY customer_key, nth
"""

CUSTOMERS_BY_PERIOD_SQL = f"""
WITH m AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM ({_DATED_BUYERS})),
-- A buyer counts in a period once: in the month before which they last bought ahead of the period.
p AS (SELECT month, lag(month) OVER (PARTITION BY customer_key ORDER BY month) AS earlier FROM m),
n AS (SELECT month, earlier, count(*) AS n FROM p GROUP BY ALL),
months AS (SELECT DISTINCT month FROM m)
SELECT a.month AS first_month, b.month AS last_month, CAST(sum(n.n) AS BIGINT) AS total_customers
FROM months a JOIN months b ON a.month <= b.month
JOIN n ON n.month BETWEEN a.month AND b.month AND (n.earlier IS NULL OR n.earlier < a.month)
GROUP BY ALL ORDER BY ALL
"""

TIME_TO_NEXT_ORDER_SQL = f"""
WITH d AS (SELECT DISTINCT customer_key, order_date FROM ({_DATED_BUYERS}) WHERE order_date <= current_date),
w AS (SELECT coalesce(lead(order_date) OVER c, current_date) - order_date AS days, lead(order_date) OVER c IS NOT NULL AS ended
      FROM d WINDOW c AS (PARTITION BY customer_key ORDER BY order_date)),
r AS (SELECT days, count(*) AS returned FROM w WHERE ended GROUP BY days),
a AS (SELECT r.days, (SELECT count(*) FROM w WHERE w.days >= r.days) AS waiting, returned FROM r)
SELECT CAST(days AS INTEGER) AS days, waiting, returned,
       (SELECT product(1 - b.returned / b.waiting) FROM a b WHERE b.days <= a.days) AS still_waiting
FROM a ORDER BY days
"""
