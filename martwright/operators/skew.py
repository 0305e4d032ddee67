"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the fact (one account, seller or product) makes one task do a third
of the work. Frequent keys are found by one bounded summary of a source
column and collected: at most 1 / share keys can qualify, so the list is small
by construction. In the join, rows
with a frequent key get a salt from a hash of their content and the
dimension rows of those keys are repeated once per salt, so each frequent key
is spread over ``buckets`` tasks; all other keys join as usual, and with no
frequent key the join is a plain join. The salt only decides where rows
travel: any choice of frequent keys gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_key_lists(sources: dict[str, tuple[DataFrame, str]], share: float = 0.01) -> dict[str, list]:
    """Keys that hold at least ``share`` of the rows of several (frame, column)
    sources, in one job: ``{name: [keys]}``, each list at most 1 / share long.

    One pass per column keeps a bounded summary of counts; it covers all rows
    and works alike for small and large tables.
    """
    most = int(1 / share)
    frames = [
        df.select(F.col(key).cast("string").alias("_key"))
        .where("_key IS NOT NULL")
        .agg(F.expr(f"approx_top_k(_key, {most}, {100 * most})").alias("_top"), F.count("*").alias("_total"))
        .select(F.lit(name).alias("_source"), "_total", F.explode("_top").alias("_k"))
        .where(F.col("_k.count") >= F.lit(share) * F.col("_total"))
        .select("_source", F.col("_k.item").alias("_key"))
        for name, (df, key) in sources.items()
    ]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    found: dict[str, list] = {name: [] for name in sources}
    for row in union.collect():
        found[row["_source"]].append(row["_key"])
    return found


def salted_join(large: DataFrame, small: DataFrame, key: str, hot: list, how: str = "left", buckets: int = 32) -> DataFrame:
    """``large.join(small, key, how)`` with each key in ``hot`` spread over
    ``buckets`` tasks. ``small`` must hold each key at most once (a
    dimension); ``hot`` is a short list (see ``frequent_key_lists``)."""
    if not hot:
        return large.join(small, key, how)
    is_hot = F.col(key).cast("string").isin(hot)
    salted = large.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(buckets))).otherwise(F.lit(0))
    )
    repeated = small.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    )
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
