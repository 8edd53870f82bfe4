"""Column expressions shared by the analyses.

Every helper returns a plain Spark ``Column`` built from built-in functions, so
the expressions stay inside whole-stage code generation and never leave the JVM.
They encode the arithmetic rules the analyses rely on: whole-number averages and
quotients truncate toward zero, calendar differences count boundaries rather
than elapsed time, and labels come from ordered band rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Whole-number quotient truncated toward zero; NULL when the divisor is 0 or NULL.

    ``-7 / 2`` gives ``-3``. The guard keeps ANSI mode from raising on a zero divisor.
    """
    n, d = col(numerator), col(denominator)
    return F.when(d != 0, F.call_function("div", n, d))


def int_avg(c: ColumnLike) -> Column:
    """Aggregate: mean of the non-NULL values as a truncated whole number (NULL if none)."""
    c = col(c)
    return trunc_div(F.sum(c), F.count(c))


def year_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar years between two dates: year(end) - year(start), birthdays ignored."""
    return F.year(col(end)) - F.year(col(start))


def month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar months between two dates: Jan 31 to Feb 1 is one month."""
    s, e = col(start), col(end)
    return year_diff(s, e) * 12 + F.month(e) - F.month(s)


def month_start(d: ColumnLike) -> Column:
    """First day of the month of a date, as a date (not a timestamp)."""
    return F.trunc(col(d), "month")


def as_of_date(as_of=None) -> Column:
    """The date an analysis is measured at: a given date or string, else today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First name, a space, last name; a NULL part counts as empty ('Bo ', ' ')."""
    return F.concat_ws("", col(first), F.lit(" "), col(last))


def percent_text(part: ColumnLike, whole: ColumnLike) -> Column:
    """Share of ``whole`` as text: rounded half away from zero to two places, no trailing zeros, then '%'.

    ``50%``, ``96.46%``, ``0.1%``. NULL when the whole is 0 or NULL or the part is NULL.
    """
    p, w = col(part), col(whole)
    pct = F.round(F.try_divide(p.cast("double"), w) * 100, 2)
    return F.when(w != 0, F.concat(F.call_function("format_number", pct, F.lit("0.##")), F.lit("%")))


def band(rules: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """Label by the first matching rule; anything else, NULL included, gets ``otherwise``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def range_bands(value: ColumnLike, below: tuple[float, str],
                ranges: Sequence[tuple[float, float, str]], otherwise: str) -> Column:
    """Label a value: under ``below[0]`` first, then inclusive ``(low, high, label)`` ranges in order.

    The first match wins, so a bound shared by two ranges goes to the earlier one;
    anything unmatched, NULL included, gets ``otherwise``.
    """
    v = col(value)
    rules = [(v < below[0], below[1])]
    rules += [(v.between(low, high), label) for low, high, label in ranges]
    return band(rules, otherwise)


# Cost bands of the product catalogue, checked in this order.
COST_BELOW = (100, "Below 100")
COST_RANGES = [
    (100, 500, "100-500"),
    (501, 1000, "500-1000"),
    (1001, 1500, "1000-1500"),
    (1501, 2000, "1500-2000"),
]
COST_OTHERWISE = "Above 2000"

# Customer age groups, checked in this order.
AGE_BELOW = (18, "Under 18")
AGE_RANGES = [
    (18, 25, "18-25"),
    (26, 40, "25-40"),
    (41, 65, "40-65"),
]
AGE_OTHERWISE = "Over 65"


def cost_range(cost: ColumnLike) -> Column:
    """Cost band of a product; unknown cost falls to 'Above 2000'."""
    return range_bands(cost, COST_BELOW, COST_RANGES, COST_OTHERWISE)


def age_group(age: ColumnLike) -> Column:
    """Age group of a customer; unknown age falls to 'Over 65'."""
    return range_bands(age, AGE_BELOW, AGE_RANGES, AGE_OTHERWISE)


def customer_segment(lifespan: ColumnLike, total_sales: ColumnLike,
                     min_months: int = 12, vip_above: int = 5000) -> Column:
    """'VIP' for long-standing big spenders, 'Regular' for other long-standing buyers, else 'New'."""
    life, sales = col(lifespan), col(total_sales)
    return band([((life >= min_months) & (sales > vip_above), "VIP"),
                 ((life >= min_months) & (sales <= vip_above), "Regular")], "New")


def buyer_segment(lifespan: ColumnLike, total_sales: ColumnLike,
                  min_months: int = 12, vip_above: int = 5000) -> Column:
    """The report's segment: long-standing buyers are 'VIP' or else 'Regular', even with unknown spend."""
    life, sales = col(lifespan), col(total_sales)
    return band([((life >= min_months) & (sales > vip_above), "VIP"), (life >= min_months, "Regular")], "New")


def product_segment(total_sales: ColumnLike, high_above: int = 50000, mid_from: int = 10000) -> Column:
    """Revenue tier of a product: 'High Performer', 'Mid-Range' or 'Low Performer' (NULL included)."""
    s = col(total_sales)
    return band([(s > high_above, "High Performer"), (s >= mid_from, "Mid-Range")], "Low Performer")


def change_label(diff: ColumnLike, up: str, down: str, same: str) -> Column:
    """Label the sign of a difference; zero and NULL give ``same``."""
    d = col(diff)
    return band([(d > 0, up), (d < 0, down)], same)
