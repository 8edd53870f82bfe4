"""Rankings: top and bottom n, ranked lists per group and cumulative (Pareto) shares.

Ties are broken by the group keys, ascending with NULL first, so every ordering
is total and the answer does not depend on partitioning. A global top n is an
``orderBy().limit(n)``, which Spark plans as a distributed top-k
(``TakeOrderedAndProject``): each task keeps its own n best rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import written


def ordering(measure: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    """Measure first (descending: NULL last; ascending: NULL first), then the keys ascending, NULL first."""
    m = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_first()
    return [m, *[F.col(k).asc_nulls_first() for k in keys]]


def top_n(totals: DataFrame, measure: str, keys: Sequence[str], n: int, descending: bool = True) -> DataFrame:
    """The first ``n`` rows by ``measure`` with the keys as tie-breakers, in that order."""
    return totals.orderBy(*ordering(measure, keys, descending)).limit(n)


def top_n_ranked(totals: DataFrame, measure: str, keys: Sequence[str], n: int,
                 rank_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1, 2, 3 ... by ``measure`` (per ``within`` group), keeping ranks up to ``n``.

    Without ``within`` the top n is cut first with a distributed top-k, so the
    numbering window sees only n rows. With groups, the window is partitioned by
    the group columns of an already aggregated table.
    """
    order = ordering(measure, keys)
    if not within:
        totals = totals.orderBy(*order).limit(n)
    ranked = totals.withColumn(rank_col, F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n)


def pareto(totals: DataFrame, measure: str, key: str, core_share: float = 0.8) -> DataFrame:
    """Rank groups by ``measure`` (NULL as 0) with running totals, running share and a core flag.

    ``is_core`` marks groups whose running share before them is below ``core_share``.
    The input is aggregated to a bounded grain (products), so a single ordered
    window over it is cheap.
    """
    value = F.coalesce(F.col(measure), F.lit(0))
    w = Window.orderBy(value.desc(), F.col(key).asc_nulls_first())
    running = Window.orderBy(value.desc(), F.col(key).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = F.sum(value).over(Window.partitionBy())
    out = (totals.withColumn("sales_rank", F.row_number().over(w))
           .withColumn("cumulative_sales", F.sum(value).over(running).cast("long"))
           .withColumn("_whole", whole))
    share = F.when(F.col("_whole") != 0, F.col("cumulative_sales") / F.col("_whole"))
    before = F.when(F.col("_whole") != 0, (F.col("cumulative_sales") - value) / F.col("_whole"))
    return (out.withColumn("cumulative_share", share)
            .withColumn("is_core", F.coalesce(before, F.lit(0.0)) < core_share)
            .drop("_whole"))


def count_below(histogram: DataFrame, group: str, value: str, count: str, parts: int | None = None) -> DataFrame:
    """For each value of a group: ``below``, how many rows of the group have a lower one, and ``total``, all its rows.

    ``histogram`` has one row per group and value, with the number of rows that have it. It is
    range-partitioned, each range accumulates its own counts, and a table with one offset per range and
    group carries the counts of all earlier ranges. No step puts more than one range into a single
    task, so the prefix sum scales with the data.
    """
    parts = parts or int(histogram.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = histogram.repartitionByRange(parts, group, value).withColumn("_part", F.spark_partition_id())
    earlier = Window.partitionBy("_part", group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # The range numbering feeds two branches below; writing it to the shared folder fixes one numbering for both.
    ranged = written(ranged.withColumn("_local", F.coalesce(F.sum(count).over(earlier), F.lit(0))), "value-histogram")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part", group).agg(F.sum(count).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("total", F.sum("_n").over(Window.partitionBy(group))).drop("_n"))
    return (ranged.join(F.broadcast(offsets), ["_part", group])
            .withColumn("below", F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset"))
