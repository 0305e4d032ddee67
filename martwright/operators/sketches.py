"""One-pass summaries: frequent items, reproducible samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_SPACE = 1 << 53


def hash_uniform(seed: int, *cols: str) -> Column:
    """A number in [0, 1) fixed by the row's key columns and ``seed``: the same
    row always draws the same number, whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_HASH_SPACE)).cast("double") / float(_HASH_SPACE)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Each row kept with probability ``fraction``, independently and
    reproducibly (the draw is a hash of the key columns and the seed)."""
    return df.where(hash_uniform(seed, *key_cols) < F.lit(fraction))


def frequent_items(df: DataFrame, item_col: str, support: float, error: float) -> DataFrame:
    """Items whose share of rows is at least ``support``, with estimated counts.

    One pass with a summary of bounded size, whatever the number of different
    items: an estimate misses by at most ``error`` of all rows. Returns items
    with estimated share >= support - error, columns ``item_col``,
    ``est_items`` (double) and ``total_rows``.
    """
    least = support - error
    # A summary of m counters misses by at most 3.5 / m of the rows.
    most, tracked = math.ceil(1 / least) + 1, math.ceil(3.5 / error)
    summary = df.agg(F.expr(f"approx_top_k(`{item_col}`, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("total_rows"))
    return (
        summary.select("total_rows", F.explode("_top").alias("_k"))
        .where(F.col("_k.count") >= F.lit(least) * F.col("total_rows"))
        .select(F.col("_k.item").alias(item_col), F.col("_k.count").cast("double").alias("est_items"), "total_rows")
    )
