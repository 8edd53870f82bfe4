"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_WORDS = 1 << 19  # of 64 hash bits each, sent to all tasks to tell most other keys apart


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key (the left one).

    Group labels such as a NULL category are real groups, so joins between two
    aggregates of the same groups must match them too.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys``, a table with this column alone and no repeated row.

    For wide rows such as texts: a small table of hash bits drops most other rows where they are, so that they
    aren't moved for the join, which then decides exactly.
    """
    hashed = F.xxhash64(key)
    word = F.pmod(F.shiftright(hashed, 6), F.lit(KEY_WORDS)).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))
    bits = keys.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    likely = df.select("*", word, bit.alias("_bit")).join(F.broadcast(bits), "_word").where(
        F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(*df.columns)
    # An inner join, since Spark would do a semi-join before the one above.
    return likely.join(keys, key).select(*df.columns)
