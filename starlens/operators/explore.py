"""Exploration of the star: table and column profiles, dimension members and date ranges.

A database would answer the first questions from its catalog. Here they are
profiling jobs: each table is scanned once, with every per-column measure folded
into a single aggregate, and the wide one-row result is reshaped into one row per
column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlens.functions.columns import as_of_date, year_diff


def profile_tables(tables: Mapping[str, DataFrame], schema: str = "gold") -> DataFrame:
    """One row per table: schema, name, type and row count (every row counted)."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"),
                    F.lit("BASE TABLE").alias("table_type"), "row_count")
            for name, df in tables.items()]
    return _stack(rows)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: position from 1, stored type name, nullability and NULL count."""
    return _stack([_column_nulls(name, df) for name, df in tables.items()])


def _column_nulls(name: str, df: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.lit(pos).alias("ordinal_position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit("YES").alias("is_nullable"),
                        F.count_if(F.col(f.name).isNull()).alias("null_count"))
               for pos, f in enumerate(df.schema.fields, start=1)]
    return df.agg(F.array(*entries).alias("c")).select(F.inline("c"))


def profile_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: exact distinct count, smallest and largest value as text, empty strings.

    Minimum and maximum follow the column's own order (numbers numerically, dates by
    time, text by code point) and are turned into text only afterwards.
    """
    return _stack([_column_values(name, df) for name, df in tables.items()])


def _column_values(name: str, df: DataFrame) -> DataFrame:
    """Value profile of one table in two passes: a wide aggregate and a stacked distinct count.

    Smallest and largest value and empty strings come from one plain aggregate.
    Distinct counts stack every column's values as (column, text) pairs, which
    identify values exactly (integers in plain decimal, dates as YYYY-MM-DD), let
    partial aggregation drop repeats in each task, and count the remaining pairs
    per column: one shuffle for the whole table instead of one per column.
    """
    fields = df.schema.fields
    entries = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        empty = F.count_if(c == "") if isinstance(f.dataType, StringType) else F.lit(0).cast("long")
        entries.append(F.struct(F.lit(i).alias("i"), F.lit(name).alias("table_name"),
                                F.lit(f.name).alias("column_name"),
                                F.min(c).cast("string").alias("min_value"),
                                F.max(c).cast("string").alias("max_value"),
                                empty.alias("empty_count")))
    extremes = df.agg(F.array(*entries).alias("c")).select(F.inline("c"))
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f.name).cast("string").alias("v"))
                                         for i, f in enumerate(fields)])))
    distinct = (pairs.where(F.col("v").isNotNull()).select("i", "v").distinct()
                .groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (extremes.join(distinct, "i", "left")
            .select("table_name", "column_name",
                    F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
                    "min_value", "max_value", "empty_count"))


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def members(df: DataFrame, cols: Sequence[str], sort: bool = False) -> DataFrame:
    """Distinct value combinations of ``cols`` (NULL is a value), optionally sorted NULL first."""
    out = df.select(*cols).distinct()
    return out.orderBy(*[F.col(c).asc_nulls_first() for c in cols]) if sort else out


def date_range(df: DataFrame, date_col: str, first: str, last: str, years: str) -> DataFrame:
    """Smallest and largest non-NULL date and the calendar years between them."""
    return (df.agg(F.min(date_col).alias(first), F.max(date_col).alias(last))
            .withColumn(years, year_diff(first, last)))


def age_range(customers: DataFrame, as_of=None) -> DataFrame:
    """Oldest and youngest birthdate and their ages in calendar years at ``as_of`` (default today)."""
    ref = as_of_date(as_of)
    return (customers.agg(F.min("birthdate").alias("oldest_birthdate"),
                          F.max("birthdate").alias("youngest_birthdate"))
            .select("oldest_birthdate", year_diff("oldest_birthdate", ref).alias("oldest_age"),
                    "youngest_birthdate", year_diff("youngest_birthdate", ref).alias("youngest_age")))
