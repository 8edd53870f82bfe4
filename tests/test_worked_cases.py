"""Small hand-worked cases: each row probes one rule (truncation, calendar months, NULL groups, bands).

The expected values follow the rules stated in the docstrings of the operators,
worked out by hand for ``as_of = 2025-01-15``. Row order is asserted where the
operator defines it.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starlens.model import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, SALES_SCHEMA, Star
from starlens.operators import measures, ranking, reports, segments, trends
from starlens.functions.columns import int_avg

AS_OF = "2025-01-15"
D = date.fromisoformat


def _customers():
    # customer_key, number, first, last, country, birthdate
    rows = [(1, "C1", "Ada", "Lane", "DE", D("2000-12-31")),
            (2, "C2", "Bo", None, "DE", D("1985-06-01")),
            (3, "C3", "Cy", "Park", "US", None),
            (4, "C4", "Di", "Roy", None, D("2008-01-01")),
            (5, "C5", "Ed", "Shaw", "US", D("1960-03-01"))]
    return [(k, None, n, f, l, c, None, None, b, None) for k, n, f, l, c, b in rows]


def _products():
    rows = [(10, "Bike", "Bikes", "Road", 500), (11, "Bike", "Bikes", "Road", 2001),
            (12, "Cap", "Wear", "Hats", 99), (13, "Bell", None, None, None)]
    return [(k, None, None, n, None, c, s, None, cost, None, None) for k, n, c, s, cost in rows]


def _sales():
    rows = [("O1", 10, 1, "2021-01-31", 2500, 1, 2500), ("O2", 10, 1, "2022-01-01", 2500, 1, 2500),
            ("O3", 12, 1, None, 1, 1, 1), ("O4", 10, 2, "2021-01-05", 5000, 3, 1666),
            ("O5", 11, 2, "2024-03-10", 50001, 1, 50001), ("O5", 12, 2, "2024-03-10", 10, 0, 10),
            ("O6", 12, 3, "2024-04-02", 25, 2, 12), ("O7", 99, 5, "2024-04-20", 7, 1, 7),
            ("O8", 12, 98, "2024-04-21", 20, 1, 20), ("O9", 12, 97, "2024-06-01", 15, 1, 15)]
    return [(o, p, c, D(d) if d else None, None, None, a, q, pr) for o, p, c, d, a, q, pr in rows]


@pytest.fixture(scope="module")
def star(spark):
    return Star(sales=spark.createDataFrame(_sales(), SALES_SCHEMA),
                customers=spark.createDataFrame(_customers(), CUSTOMERS_SCHEMA),
                products=spark.createDataFrame(_products(), PRODUCTS_SCHEMA))


def test_customer_report(star):
    got = {r["customer_key"]: r.asDict() for r in reports.customer_report(star, AS_OF).collect()}
    cols = ["customer_name", "age", "age_group", "customer_segment", "last_order", "recency", "total_orders",
            "total_sales", "total_quantity", "total_products", "lifespan", "avg_order_value", "avg_monthly_spend"]
    want = {
        None: [" ", None, "Over 65", "New", D("2024-06-01"), 7, 2, 35, 2, 1, 2, 17, 17],
        1: ["Ada Lane", 25, "18-25", "Regular", D("2022-01-01"), 36, 2, 5000, 2, 1, 12, 2500, 416],
        2: ["Bo ", 40, "25-40", "VIP", D("2024-03-10"), 10, 2, 55011, 4, 3, 38, 27505, 1447],
        3: ["Cy Park", None, "Over 65", "New", D("2024-04-02"), 9, 1, 25, 2, 1, 0, 25, 25],
        5: ["Ed Shaw", 65, "40-65", "New", D("2024-04-20"), 9, 1, 7, 1, 1, 0, 7, 7],
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert [got[key][c] for c in cols] == values, key


def test_product_report(star):
    got = {r["product_key"]: r.asDict() for r in reports.product_report(star, AS_OF).collect()}
    cols = ["last_sale", "recency_in_months", "product_segment", "lifespan", "total_orders", "total_sales",
            "total_quantity", "total_customers", "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue"]
    want = {
        None: [D("2024-04-20"), 9, "Low Performer", 0, 1, 7, 1, 1, 7.0, 7, 7],
        10: [D("2022-01-01"), 36, "Mid-Range", 12, 3, 10000, 5, 2, 2222.2, 3333, 833],
        11: [D("2024-03-10"), 10, "High Performer", 0, 1, 50001, 1, 1, 50001.0, 50001, 50001],
        12: [D("2024-06-01"), 7, "Low Performer", 3, 4, 70, 4, 4, 15.8, 17, 23],
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert [got[key][c] for c in cols] == values, key


def test_cumulative_series(star):
    months = trends.monthly(star.sales, F.sum("sales_amount").alias("total_sales"), int_avg("price").alias("p"))
    alltime = trends.cumulative(months, "order_date", "total_sales", "run")
    month = trends.cumulative(alltime, "order_date", "total_sales", "month_run", reset=F.col("order_date"))
    year = trends.cumulative(month, "order_date", "total_sales", "ytd", reset=F.year("order_date"))
    out = trends.running_mean_of_means(year, "order_date", "p", "mavg").orderBy("order_date")
    got = [(r["order_date"].isoformat(), r["total_sales"], r["run"], r["month_run"], r["ytd"], r["mavg"])
           for r in out.collect()]
    assert got == [("2021-01-01", 7500, 7500, 7500, 7500, 2083),
                   ("2022-01-01", 2500, 10000, 2500, 2500, 2291),
                   ("2024-03-01", 50011, 60011, 50011, 50011, 9862),
                   ("2024-04-01", 52, 60063, 52, 50063, 7400),
                   ("2024-06-01", 15, 60078, 15, 50078, 5923)]


def test_yearly_performance(star):
    products = star.products.select(F.col("product_key").alias("_pk"), "product_name")
    lines = star.dated_sales.join(products, F.col("product_key") == F.col("_pk"), "left")
    totals = lines.groupBy(F.year("order_date").alias("order_year"), "product_name").agg(
        F.sum("sales_amount").alias("current_sales"))
    out = trends.compare_periods(totals, "product_name", "order_year", "current_sales").orderBy(
        F.col("product_name").asc_nulls_first(), "order_year")
    got = [tuple(r[c] for c in ["order_year", "product_name", "current_sales", "average_sales", "diff_avg",
                                "average_change", "previous_year_sales", "previous_year_difference",
                                "previous_year_change"]) for r in out.collect()]
    assert got == [(2024, None, 7, 7, 0, "Average", None, None, "No Change"),
                   (2021, "Bike", 7500, 20000, -12500, "Below Average", None, None, "No Change"),
                   (2022, "Bike", 2500, 20000, -17500, "Below Average", 7500, -5000, "Decrease"),
                   (2024, "Bike", 50001, 20000, 30001, "Above Average", 2500, 47501, "Increase"),
                   (2024, "Cap", 70, 70, 0, "Average", None, None, "No Change")]


def test_category_share(star):
    totals = measures.revenue_by(star.sales, star.products, "product_key", ["category"], name="total_sales")
    out = measures.share_of_total(totals, "total_sales", "overall_sales", "pct").orderBy(F.desc("total_sales"))
    assert [(r["category"], r["total_sales"], r["overall_sales"], r["pct"]) for r in out.collect()] == [
        ("Bikes", 60001, 60079, "99.87%"), ("Wear", 71, 60079, "0.12%"), (None, 7, 60079, "0.01%")]


def test_percent_text_formats(spark):
    from starlens.functions.columns import percent_text
    df = spark.createDataFrame([(1, 2), (9646, 10000), (1, 1000), (0, 5), (1, 0), (None, 5)], "p long, w long")
    assert [r[0] for r in df.select(percent_text("p", "w")).collect()] == ["50%", "96.46%", "0.1%", "0%", None,
                                                                          None]


def test_cost_ranges(star):
    got = {r["cost_range"]: r["total_products"] for r in segments.cost_range_counts(star.products).collect()}
    assert got == {"Above 2000": 2, "100-500": 1, "Below 100": 1}


def test_customer_segments(star):
    got = [tuple(r) for r in segments.customer_segments(star).collect()]
    assert got == [(1, 5001, 12, "VIP"), (2, 55011, 38, "VIP"), (3, 25, 0, "New"), (4, None, None, "New"),
                   (5, 7, 0, "New")]


def test_global_measures(star):
    values = {k: df.first()[0] for k, df in measures.global_measures(star).items()}
    assert values == {"total_sales": 60079, "total_quantity": 12, "avg_price": 5673, "total_orders": 9,
                      "total_products": 3, "total_customers": 5, "ordering_customers": 6}


def test_key_metrics_on_empty_tables(spark):
    empty = Star(sales=spark.createDataFrame([], SALES_SCHEMA),
                 customers=spark.createDataFrame([], CUSTOMERS_SCHEMA),
                 products=spark.createDataFrame([], PRODUCTS_SCHEMA))
    got = [tuple(r) for r in measures.key_metrics(empty).collect()]
    assert got == [("Total Sales", None), ("Total Quantity", None), ("Average Price", None),
                   ("Total No. of Orders", 0), ("Total No. of Products", 0), ("Total No. of Customers", 0)]


def test_truncating_average_and_division(spark):
    df = spark.createDataFrame([(-7,), (0,), (None,)], "x int")
    assert df.agg(int_avg("x")).first()[0] == -3
    assert spark.createDataFrame([(None,)], "x int").agg(int_avg("x")).first()[0] is None


def test_top_n_breaks_ties_by_key(star, spark):
    totals = spark.createDataFrame([("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", None)], "k string, v long")
    assert [r[0] for r in ranking.top_n(totals, "v", ["k"], 4).collect()] == ["c", None, "a", "b"]
    assert [r[0] for r in ranking.top_n(totals, "v", ["k"], 2, descending=False).collect()] == ["d", None]
