"""Measures of the sales star: totals, breakdowns by a dimension, shares and roll-ups.

Fact-to-dimension breakdowns aggregate the fact table to the dimension key first
and join afterwards. Partial aggregation collapses hot keys on the map side, the
join then sees one row per key instead of one per sales line, and a dimension key
that repeats still multiplies the key's totals exactly as a line-level join would.
Fact rows with no matching dimension row keep NULL dimension columns, so all
orphans, and lines with a NULL key, fall into one NULL group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import int_avg, percent_text
from starlens.model import Star

FACT_KEY = "_fact_key"


def keyed_totals(sales: DataFrame, key: str, sums: Sequence[str] = ("sales_amount",),
                 extra: Sequence[Column] = (), by: Sequence[str] = ()) -> DataFrame:
    """Sum ``sums`` (and any ``extra`` aggregates) per fact ``key`` and optional ``by`` columns.

    The fact key is renamed to ``_fact_key`` so the later dimension join cannot confuse it
    with the dimension's own key.
    """
    aggs = [F.sum(c).alias(c) for c in sums] + list(extra)
    return (sales.groupBy(F.col(key).alias(FACT_KEY), *by).agg(*aggs))


def attach(keyed: DataFrame, dim: DataFrame, key: str, dim_cols: Sequence[str]) -> DataFrame:
    """Left-join key-level fact aggregates to a dimension, keeping the dimension's columns.

    Each dimension row with an equal key gets the key's aggregates (repeated keys
    multiply); unmatched keys get NULL dimension columns, the dimension's key included.
    """
    side = dim.select(*dict.fromkeys([key, *dim_cols]))
    return keyed.join(side, F.col(FACT_KEY) == side[key], "left").drop(FACT_KEY)


def revenue_by(sales: DataFrame, dim: DataFrame, key: str, by: Sequence[str],
               measure: str = "sales_amount", name: str = "total_revenue") -> DataFrame:
    """Sum of ``measure`` over all fact rows per dimension columns ``by`` (fact-driven, orphans under NULL)."""
    keyed = keyed_totals(sales, key, [measure])
    joined = attach(keyed, dim, key, by)
    return joined.groupBy(*by).agg(F.sum(measure).alias(name))


def global_measures(star: Star) -> dict[str, DataFrame]:
    """One-row DataFrames of the headline measures, each computed over all rows."""
    s, p, c = star.sales, star.products, star.customers
    return {
        "total_sales": s.agg(F.sum("sales_amount").alias("total_sales")),
        "total_quantity": s.agg(F.sum("quantity").alias("total_quantity")),
        "avg_price": s.agg(int_avg("price").alias("avg_price")),
        "total_orders": s.agg(F.count_distinct("order_number").alias("total_orders")),
        "total_products": p.agg(F.count_distinct("product_name").alias("total_products")),
        "total_customers": c.agg(F.count("customer_key").alias("total_customers")),
        "ordering_customers": s.agg(F.count_distinct("customer_key").alias("total_customers")),
    }


# Labels of the headline measure sheet, in sheet order.
KEY_METRIC_LABELS = [
    "Total Sales",
    "Total Quantity",
    "Average Price",
    "Total No. of Orders",
    "Total No. of Products",
    "Total No. of Customers",
]


def key_metrics(star: Star) -> DataFrame:
    """The six headline measures as labelled rows, reading each table once.

    One aggregate per table (the fact table's four measures share a single scan),
    then each one-row result is unpivoted and the three are stacked. Always six rows.
    """
    labels = KEY_METRIC_LABELS
    fact = star.sales.agg(
        F.sum("sales_amount").cast("long").alias(labels[0]),
        F.sum("quantity").cast("long").alias(labels[1]),
        int_avg("price").cast("long").alias(labels[2]),
        F.count_distinct("order_number").cast("long").alias(labels[3]))
    products = star.products.agg(F.count_distinct("product_name").cast("long").alias(labels[4]))
    customers = star.customers.agg(F.count("customer_key").cast("long").alias(labels[5]))
    sheets = [wide.unpivot([], [F.col(f"`{c}`") for c in wide.columns], "measure_name", "measure_value")
              for wide in (fact, products, customers)]
    return sheets[0].unionByName(sheets[1]).unionByName(sheets[2])


def share_of_total(totals: DataFrame, measure: str, whole_name: str, pct_name: str,
                   within: Sequence[str] = ()) -> DataFrame:
    """Add the sum of ``measure`` over all rows (or over rows sharing ``within``) and the share as text.

    ``totals`` is already aggregated to a small grain (categories, countries), so the
    unpartitioned window runs over a handful of rows.
    """
    w = Window.partitionBy(*within)
    return (totals.withColumn(whole_name, F.sum(measure).over(w))
            .withColumn(pct_name, percent_text(measure, whole_name)))


def share_fraction(part: str, whole: str) -> Column:
    """``part / whole`` as a double; NULL when the whole is 0 or NULL or the part is NULL."""
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole))


def revenue_rollup(star: Star) -> DataFrame:
    """Revenue and units by category and subcategory, with category subtotals and a grand total.

    A real NULL category or subcategory stays distinguishable from a subtotal
    through ``grouping_level``, taken from Spark's ``grouping_id``.
    """
    keyed = keyed_totals(star.sales, "product_key", ["sales_amount", "quantity"])
    joined = attach(keyed, star.products, "product_key", ["category", "subcategory"])
    rolled = (joined.rollup("category", "subcategory")
              .agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"),
                   F.grouping_id().alias("_level")))
    level = (F.when(F.col("_level") == 0, "subcategory").when(F.col("_level") == 1, "category")
             .otherwise("total"))
    return rolled.select(level.alias("grouping_level"), "category", "subcategory",
                         F.col("total_sales").cast("long"), F.col("total_quantity").cast("long"))


def margins_by_product(star: Star) -> DataFrame:
    """Revenue, cost, gross profit and margin per product row; sales of unknown products form one row.

    Lines are summed per product key before the catalogue is joined. Only lines with an amount, a quantity
    and a known cost count toward cost and profit.
    """
    complete = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    keyed = star.sales.groupBy(F.col("product_key").alias("_key")).agg(
        F.sum("sales_amount").alias("_sales"), F.sum(F.when(complete, F.col("sales_amount"))).alias("_costed"),
        F.sum(F.when(complete, F.col("quantity"))).alias("_units"))
    columns = ["product_key", "product_name", "category", "subcategory", "product_cost"]
    catalogue = star.products.withColumnRenamed("cost", "product_cost").select(columns)
    totals = keyed.join(catalogue, F.col("_key") == F.col("product_key"), "left").groupBy(columns).agg(
        F.sum("_sales").alias("total_sales"),
        F.sum(F.when(F.col("product_cost").isNotNull(), F.col("_costed"))).alias("costed_sales"),
        F.sum(F.col("_units") * F.col("product_cost")).alias("total_cost"))
    return (totals.withColumn("gross_profit", F.col("costed_sales") - F.col("total_cost"))
            .withColumn("margin", share_fraction("gross_profit", "costed_sales")))
