"""Top-k reports, overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps
    its own k best), so only k rows per task reach the final merge. ``order``
    must be total so ties resolve the same way on every run.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # At most k rows reach this window.
    return best.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with ranks 1..k.

    A ``row_number() <= k`` filter lets Spark apply a per-task group limit
    before the shuffle, so a group with many rows sends only k of them from
    each task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
