"""Loading jobs: full refreshes from landed files, quarantine, report snapshots and customer merges.

Each job reads ``landed_lines.parquet`` (and star tables where needed) from the
given folder and writes into a ``Warehouse``. Without an explicit ``warehouse``
folder, a fresh one is made under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.model import CUSTOMERS_SCHEMA, Star, read_table
from starlens.operators.erasure import PERSONAL, expired_keys, without_expired_lines, without_personal_data
from starlens.session import new_run_folder
from starlens.sources import loads
from starlens.sources.landed import shop_deliveries
from starlens.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))


def load_sales(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return loads.refresh_table(_warehouse(spark, warehouse), read_table(spark, folder, "landed_lines"), "fact_sales")


def load_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return loads.refresh_table(_warehouse(spark, warehouse), read_table(spark, folder, "landed_lines"),
                               "dim_customers")


def load_products(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return loads.refresh_table(_warehouse(spark, warehouse), read_table(spark, folder, "landed_lines"),
                               "dim_products")


def quarantine_feed_lines(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return loads.quarantine_all(_warehouse(spark, warehouse), read_table(spark, folder, "landed_lines"))


def refresh_warehouse(spark: SparkSession, folder: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    return loads.refresh_warehouse(_warehouse(spark, warehouse), read_table(spark, folder, "landed_lines"), as_of)


def publish_reports(spark: SparkSession, folder: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Snapshot both reports of the star in ``folder`` for ``as_of`` and register them under their names."""
    wh = _warehouse(spark, warehouse)
    pub = wh.begin()
    summary = pub.write("_report_summary", loads.publish_reports(pub, Star.read(spark, folder), as_of))
    pub.commit()
    wh.register("report_customers", "report_products")
    return summary


def upsert_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return loads.upsert_customers(_warehouse(spark, warehouse), read_table(spark, folder, "landed_lines"),
                                  read_table(spark, folder, "dim_customers"))


def clean_star(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    return loads.clean_star(_warehouse(spark, warehouse), Star.read(spark, folder))


def expire_customer_data(spark: SparkSession, folder: str, as_of=None, years: int = 3,
                         warehouse: str | None = None) -> DataFrame:
    """Erase the personal data of customers inactive for ``years``; sales and their breakdowns stay as they are.

    The stored customers and landed lines (at first those of ``folder``) are replaced in one commit, so reloads
    from the stored lines don't bring the data back. Folders of earlier versions are left to the owner of the
    warehouse to delete.
    """
    wh = _warehouse(spark, warehouse)
    stored = wh.snapshot()
    sales, customers, landed = (stored[name] if name in stored else read_table(spark, folder, name)
                                for name in ("fact_sales", "dim_customers", "landed_lines"))
    pub = wh.begin()
    expired = pub.write("_expired_keys", expired_keys(Star(sales, customers, read_table(spark, folder, "dim_products")), as_of, years))
    erased = pub.write("dim_customers", without_personal_data(customers, expired))
    pub.write("landed_lines", without_expired_lines(landed, expired))
    pub.commit()
    return erased


def monitor_shop_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines and revenue that each shop's sales feed delivered per day, with the days of silence."""
    return shop_deliveries(read_table(spark, folder, "landed_lines"))


def parsed_feed_sql(feed: str, first_delivery_only: bool = True) -> str:
    """SQL of a feed's well-formed data lines, typed by the feed's schema, with file and line number."""
    from starlens.sources.landed import FEEDS
    schema, bounds = FEEDS[feed]
    field = '"(?:[^"]|"")*"|[^,"]*'
    cols, checks = [], []
    for i, f in enumerate(schema.fields, start=1):
        v = f"v[{i}]"
        t = f.dataType.simpleString()
        if t == "string":
            cols.append(f"{v} AS {f.name}")
            continue
        sql_type = {"bigint": "BIGINT", "int": "INTEGER", "smallint": "SMALLINT", "date": "DATE"}[t]
        pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}" if t == "date" else "-?[0-9]+"
        cols.append(f"TRY_CAST({v} AS {sql_type}) AS {f.name}")
        check = f"regexp_full_match({v}, '{pattern}') AND TRY_CAST({v} AS {sql_type}) IS NOT NULL"
        if f.name in bounds:
            low, high = bounds[f.name]
            check += f" AND TRY_CAST({v} AS {sql_type}) BETWEEN {low} AND {high}"
        checks.append(f"({v} IS NULL OR ({check}))")
    delivery = ("JOIN (SELECT file_name, min(landed_at) AS landed_at FROM l GROUP BY 1) d "
                "USING (file_name, landed_at)") if first_delivery_only else ""
    return f"""
WITH l AS (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM landed_lines WHERE feed = '{feed}'),
x AS (
  SELECT l.*, regexp_extract_all(',' || text, ',({field})', 1) AS raw,
         regexp_full_match(text, '(?:{field})(?:,(?:{field}))*') AS shaped
  FROM l {delivery} WHERE line_no <> 1 AND text <> ''),
y AS (
  SELECT *, list_transform(raw, lambda r: CASE WHEN r = '' THEN NULL
                                          WHEN starts_with(r, '"') THEN replace(r[2:-2], '""', '"')
                                          ELSE r END) AS v
  FROM x WHERE shaped AND len(raw) = {len(schema.fields)})
SELECT file_name, line_no, landed_at, {", ".join(cols)}
FROM y WHERE {" AND ".join(checks)}
"""


def _load_sql(feed: str) -> str:
    from starlens.sources.landed import FEEDS
    return f"SELECT {', '.join(FEEDS[feed][0].names)} FROM ({parsed_feed_sql(feed)})"


LOAD_SALES_SQL = _load_sql("fact_sales")

LOAD_CUSTOMERS_SQL = _load_sql("dim_customers")

LOAD_PRODUCTS_SQL = _load_sql("dim_products")

MONITOR_SHOP_FEEDS_SQL = f"""
WITH l AS (SELECT *, CASE WHEN contains(file_name, '/') THEN split_part(file_name, '/', 1) ELSE '' END AS shop
           FROM landed_lines WHERE feed = 'fact_sales'),
d AS (SELECT shop, file_name, landed_at, count(*) FILTER (line_no <> 1 AND regexp_replace(line, '\\r$', '') <> '') AS n,
             landed_at = min(landed_at) OVER (PARTITION BY file_name) AS is_first
      FROM l GROUP BY shop, file_name, landed_at),
g AS (SELECT file_name, landed_at, count(*) AS good, sum(sales_amount) AS sales
      FROM ({parsed_feed_sql("fact_sales")}) GROUP BY ALL),
days AS (
  SELECT shop, CAST(landed_at AS DATE) AS landed_date, count(*) FILTER (is_first) AS new_files,
         count(*) FILTER (NOT is_first) AS redelivered_files, sum(coalesce(good, 0)) AS loaded_lines,
         sum(n - coalesce(good, 0)) FILTER (is_first) AS rejected_lines, sum(sales) AS total_sales
  FROM d LEFT JOIN g USING (file_name, landed_at) GROUP BY ALL),
calendar AS (
  SELECT shop, CAST(unnest(generate_series(min(landed_date), (SELECT max(landed_date) FROM days), INTERVAL 1 DAY)) AS DATE)
         AS landed_date FROM days GROUP BY shop)
SELECT shop, landed_date, coalesce(new_files, 0) AS new_files, coalesce(redelivered_files, 0) AS redelivered_files,
       CAST(coalesce(loaded_lines, 0) AS BIGINT) AS loaded_lines,
       CAST(coalesce(rejected_lines, 0) AS BIGINT) AS rejected_lines, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(landed_date - (SELECT max(e.landed_date) FROM days e WHERE e.shop = c.shop AND e.new_files > 0
                           AND e.landed_date <= c.landed_date) AS INTEGER) AS silent_days
FROM calendar c LEFT JOIN days USING (shop, landed_date)
"""

EXPIRE_CUSTOMER_DATA_SQL = f"""
WITH activity AS (
  SELECT customer_key AS k, greatest(max(create_date), (SELECT max(order_date) FROM fact_sales f
                                                        WHERE f.customer_key = c.customer_key)) AS last_day
  FROM dim_customers c GROUP BY customer_key)
SELECT {", ".join(f"CASE WHEN k IS NULL THEN {c} END AS {c}" if c in PERSONAL else c for c in CUSTOMERS_SCHEMA.names)}
FROM dim_customers LEFT JOIN (FROM activity WHERE last_day < current_date - INTERVAL 3 YEAR) ON k = customer_key
"""
