"""Change over time: period totals, running totals, period-over-period comparisons.

All of them first aggregate dated sales lines to a calendar grain (year, month),
whose size is bounded by the calendar rather than by the data. Windows, even
unpartitioned ones, only ever run over those few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import change_label, month_start, trunc_div

# Calendar grains: output column names and the functions that compute them from a date.
GRAINS = {
    "year": [("order_year", F.year)],
    "year_month": [("order_year", F.year), ("order_month", F.month)],
    "month": [("order_date", month_start)],
}


def dated(sales: DataFrame, date_col: str = "order_date") -> DataFrame:
    return sales.where(F.col(date_col).isNotNull())


def by_period(sales: DataFrame, grain: str, measures: Sequence[Column], date_col: str = "order_date") -> DataFrame:
    """Aggregate dated lines per calendar period, sorted by period."""
    parts = GRAINS[grain]
    period = [fn(F.col(date_col)).alias(name) for name, fn in parts]
    return dated(sales, date_col).groupBy(*period).agg(*measures).orderBy(*[name for name, _ in parts])


def sales_measures() -> list[Column]:
    """Revenue, distinct buyers and units, the usual measures of a period."""
    return [F.sum("sales_amount").alias("total_sales"),
            F.count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity")]


def monthly(sales: DataFrame, *measures: Column) -> DataFrame:
    """Dated lines aggregated per month start (unsorted)."""
    return dated(sales).groupBy(month_start("order_date").alias("order_date")).agg(*measures)


def cumulative(periods: DataFrame, period: str, measure: str, out: str,
               reset: Column | None = None) -> DataFrame:
    """Running sum of ``measure`` over periods in order, restarting whenever ``reset`` changes."""
    w = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if reset is not None:
        w = Window.partitionBy(reset).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.withColumn(out, F.sum(measure).over(w))


def running_mean_of_means(periods: DataFrame, period: str, mean: str, out: str) -> DataFrame:
    """Cumulative mean of per-period means, truncated toward zero (periods without a mean are skipped)."""
    w = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.withColumn(out, trunc_div(F.sum(mean).over(w), F.count(mean).over(w)))


def compare_periods(totals: DataFrame, entity: str, period: str, measure: str) -> DataFrame:
    """Compare each entity's period value with its own truncated mean and with its previous period.

    The previous period is the entity's latest earlier period present; gaps are not
    filled, so a first period has no previous value and is labelled 'No Change'.
    """
    per_entity = Window.partitionBy(entity)
    ordered = per_entity.orderBy(period)
    return (totals
            .withColumn("average_sales", trunc_div(F.sum(measure).over(per_entity),
                                                   F.count(measure).over(per_entity)))
            .withColumn("diff_avg", F.col(measure) - F.col("average_sales"))
            .withColumn("average_change", change_label("diff_avg", "Above Average", "Below Average", "Average"))
            .withColumn("previous_year_sales", F.lag(measure).over(ordered))
            .withColumn("previous_year_difference", F.col(measure) - F.col("previous_year_sales"))
            .withColumn("previous_year_change",
                        change_label("previous_year_difference", "Increase", "Decrease", "No Change")))


def year_over_year(months: DataFrame, measure: str = "total_sales") -> DataFrame:
    """Each month's value against the same calendar month one year earlier.

    A self-join on the month shifted by a year, so a missing earlier month gives
    NULL instead of pairing with a different month.
    """
    prior = months.select(F.add_months("order_date", 12).alias("order_date"),
                          F.col(measure).alias("previous_year_sales"))
    joined = months.join(prior, "order_date", "left")
    change = F.when(F.col("previous_year_sales") != 0,
                    (F.col(measure) - F.col("previous_year_sales")) * 100.0 / F.col("previous_year_sales"))
    return joined.withColumn("change_pct", change.cast("double"))


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, mean and longest lead time, late lines and shipping anomalies."""
    shipped = F.col("shipping_date").isNotNull()
    lead = F.datediff("shipping_date", "order_date")
    return (dated(sales).groupBy(month_start("order_date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(shipped).alias("shipped_lines"),
                 F.avg(lead).alias("avg_lead_days"),
                 F.max(lead).alias("max_lead_days"),
                 F.count_if(shipped & F.col("due_date").isNotNull()
                            & (F.col("due_date") < F.col("shipping_date"))).alias("late_lines"),
                 F.count_if(F.col("shipping_date") < F.col("order_date")).alias("early_anomalies"))
            .orderBy("order_date"))


def revenue_change_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue change from the year before, split into prices, quantities and range.

    Products sold in both years give the effect of their mean price and of their quantity; all others were
    added, dropped or have no units, and give the range effect. The lines are summed per year and product
    before the catalogue is joined, and every sum counts for its own year and, as the past, for the next one.
    """
    keyed = dated(sales).groupBy(F.year("order_date").alias("year"), "product_key").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("s"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("q"))
    catalogue = products.groupBy(F.col("product_key").alias("_pk"), "category").agg(F.count(F.lit(1)).alias("_rows"))
    copies = F.coalesce("_rows", F.lit(1))
    totals = (keyed.join(catalogue, F.col("product_key") == F.col("_pk"), "left")
              .select("year", "category", "product_key", (F.col("s") * copies).alias("s"), (F.col("q") * copies).alias("q")))
    both = totals.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    now, past = F.col("later") == 0, F.col("later") == 1

    def total(value: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(value)).otherwise(0))

    per_product = both.groupBy((F.col("year") + F.col("later")).alias("order_year"), "category", "product_key").agg(
        total("s", now).alias("s1"), total("q", now).alias("q1"), total("s", past).alias("s0"), total("q", past).alias("q0"),
        F.bool_or(now).alias("now"), F.bool_or(past).alias("past"))
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    price_before = F.try_divide(F.col("s0").cast("double"), F.col("q0"))
    price = F.try_divide(F.col("s1").cast("double"), F.col("q1"))
    change = F.col("s1") - F.col("s0")

    def effect(value: Column) -> Column:
        return F.round(F.sum(F.when(kept, value).otherwise(0.0)), 2)

    return (per_product.groupBy("order_year", "category")
            .agg(F.sum(change).alias("sales_change"),
                 effect((price - price_before) * F.col("q1")).alias("price_effect"),
                 effect((F.col("q1") - F.col("q0")) * price_before).alias("quantity_effect"),
                 F.sum(F.when(kept, 0).otherwise(change)).alias("range_effect"),
                 F.bool_or("now").alias("now"), F.bool_or("past").alias("past"))
            .where("now and past").drop("now", "past"))
