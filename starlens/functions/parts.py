"""Even parts of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_ROWS = 250_000
MOST_PARTS = 200  # up to so many, Spark deals rows straight to files; beyond, each task first sorts all its rows in memory


def part_count(*tables: DataFrame, part_rows: int = PART_ROWS) -> int:
    """The number of parts that gives each about ``part_rows`` rows of the largest table, at most ``MOST_PARTS``."""
    return min(max(df.count() for df in tables) // part_rows + 1, MOST_PARTS)


def in_parts(df: DataFrame, *columns: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Deal rows by ``columns`` into parts of about ``part_rows`` rows, or more where that takes over ``MOST_PARTS``.

    Groups of these columns can then be formed part by part. The columns together should have many values;
    copies of one combination share a part.
    """
    return df.repartition(part_count(df, part_rows=part_rows), *columns)


def paired_parts(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 part_rows: int = PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """Deal two tables by their keys into the same number of parts, of about ``part_rows`` rows of the larger one.

    Equal keys are in parts of the same number, so these tables are joined, and the result is grouped by the
    key, part by part.
    """
    parts = part_count(left, right, part_rows=part_rows)
    return left.repartition(parts, left_key), right.repartition(parts, right_key)
