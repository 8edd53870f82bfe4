"""Customer history: all versions of every customer, and sales with the customer data of their day.

Both jobs write their tables into a ``Warehouse``, by default a new one under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.model import CUSTOMERS_SCHEMA, SALES_SCHEMA, read_table
from starlens.operators.history import VALUES, customer_versions, with_versions
from starlens.plans.loading import parsed_feed_sql
from starlens.session import new_run_folder
from starlens.sources.loads import customer_changes
from starlens.sources.warehouse import Publication, Warehouse


def _write_history(publication: Publication, spark: SparkSession, folder: str) -> DataFrame:
    changes, _ = customer_changes(read_table(spark, folder, "landed_lines"))
    return publication.write("customer_history",
                             customer_versions(read_table(spark, folder, "dim_customers"), changes))


def customer_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each customer with the time it was valid, from the dimension and all landed changes."""
    publication = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse")).begin()
    history = _write_history(publication, spark, folder)
    publication.commit()
    return history


def sales_with_customer_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Every sale with the customer data valid on its order date, so that past figures don't shift."""
    publication = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse")).begin()
    history = _write_history(publication, spark, folder)
    sales = publication.write("sales_with_customer_history",
                              with_versions(read_table(spark, folder, "fact_sales"), history))
    publication.commit()
    return sales


_ROW = "{" + ", ".join(f"'{c}': {c}" for c in VALUES) + "}"
_COLUMNS = ", ".join(CUSTOMERS_SCHEMA.names)

CUSTOMER_HISTORY_SQL = f"""
WITH changes AS (
  SELECT *, {_ROW} AS r FROM ({parsed_feed_sql("dim_customers", first_delivery_only=False)})
  WHERE customer_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_key, landed_at ORDER BY line_no DESC, file_name DESC) = 1),
opening AS (SELECT DISTINCT {_COLUMNS} FROM dim_customers),
effective AS (
  SELECT c.* FROM (SELECT *, lag(r) OVER (PARTITION BY customer_key ORDER BY landed_at) AS earlier,
                          row_number() OVER (PARTITION BY customer_key ORDER BY landed_at) AS nth FROM changes) c
  WHERE CASE WHEN nth > 1 THEN r IS DISTINCT FROM earlier
             ELSE NOT EXISTS (FROM opening o WHERE o.customer_key = c.customer_key)
               OR EXISTS (FROM (SELECT customer_key, {_ROW} AS r FROM opening) o
                          WHERE o.customer_key = c.customer_key AND o.r IS DISTINCT FROM c.r) END)
SELECT {_COLUMNS}, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(landed_at) FROM effective e WHERE e.customer_key = o.customer_key) AS valid_to
FROM opening o
UNION ALL
SELECT {_COLUMNS}, landed_at, lead(landed_at) OVER (PARTITION BY customer_key ORDER BY landed_at) FROM effective
"""

SALES_WITH_CUSTOMER_HISTORY_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL})
SELECT {", ".join(f"s.{c}" for c in SALES_SCHEMA.names)}, {", ".join(f"h.{c}" for c in VALUES)}, h.valid_from
FROM fact_sales s LEFT JOIN history h ON h.customer_key = s.customer_key
 AND coalesce(h.valid_from <= s.order_date, s.order_date IS NOT NULL)
 AND coalesce(h.valid_to > s.order_date, s.order_date IS NOT NULL)
"""
