"""Small plan helpers shared by operators: rankings within groups and overall."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` by ``order`` and number them from 1.

    ``row_number() <= n`` over a partitioned window is planned with a
    WindowGroupLimit, so each map task keeps only n rows per key before the
    shuffle; a hot key never ships more than n rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(rank_col) <= n)


def join_in_blocks(left: DataFrame, right: DataFrame, left_id: str, right_id: str, condition: Column,
                   block_rows: int = 4_000) -> DataFrame:
    """Join on a condition without equal keys, such as a price range.

    Both sides are dealt into blocks by the hash of their id, and each pair of
    blocks is a join key of its own.  Tasks thus stay bounded and even however
    the tables grow, and no side has to fit into memory.
    """
    # Many pairs of blocks for each core, so that hashing them to partitions comes out even.
    least = math.ceil(math.sqrt(16 * left.sparkSession.sparkContext.defaultParallelism))
    blocks = {"lb": max(least, math.ceil(left.count() / block_rows)), "rb": max(least, math.ceil(right.count() / block_rows))}

    def dealt(rows: DataFrame, own: str, row_id: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(row_id), F.lit(blocks[own]))
        copies = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)).cast("array<bigint>"))
        return spread(rows.withColumn(own, block).withColumn(other, copies), "lb", "rb")

    pairs = dealt(left, "lb", left_id, "rb").join(dealt(right, "rb", right_id, "lb"), ["lb", "rb"])
    return pairs.where(condition).drop("lb", "rb")


def score_key(col: Column, decimals: int = 9) -> Column:
    """Sort key for floating scores: rounded so that summation order cannot break ties."""
    return F.round(col, decimals)


def global_rank(df: DataFrame, order: list[Column], n: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Global top-n with 1-based rank: ``orderBy().limit()`` (a take-ordered plan), then numbering.

    Only ever applied where the kept set is small (a top-n list).
    """
    kept = df.orderBy(*order)
    if n is not None:
        kept = kept.limit(n)
    w = Window.orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(w))
