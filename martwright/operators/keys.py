"""Dense, gap-free surrogate keys in a global order, without a single-partition
window.

A plain ``row_number()`` over an unpartitioned window moves every row to one
task. Instead rows are range-partitioned on the ordering columns, sorted within
each partition and numbered locally; the partition sizes (one number per
partition) give each partition's offset. The numbered rows are written once to
the shared checkpoint folder first: range bounds are sampled, so the numbering
and the partition sizes must come from the same materialized data, and the
written table also cuts the lineage for executors lost later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


from martwright.session import new_scratch_path

_PART = "_kpart"
_ROW = "_krow"


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared
    checkpoint folder and read it from there: for intermediate tables that
    several later steps read. It cuts the lineage (a lost executor does not
    replay the plan) and later reads prune columns. Zstandard halves ids of
    random digits, which faster codecs leave as they are."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def _range_partitioned(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on ``order``. Without an explicit count, adaptive
    execution sizes the partitions from the data (it only merges adjacent
    ranges, so the global order is kept)."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def _ordered(order_cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def with_positions(
    df: DataFrame,
    order_cols: list[str | Column],
    position_col: str = "_position",
    num_partitions: int | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Add ``position_col``: the row's 0-based position in ascending order of
    ``order_cols`` (which must order rows totally). With ``among``, a condition
    that is never NULL, only rows that meet it count; the others get NULL."""
    order = _ordered(order_cols)
    counted = F.lit(True) if among is None else among
    # Rows that count come first in their partition, so that they have no gaps.
    within = order if among is None else [(~among).asc(), *order]
    staged = materialize(
        _range_partitioned(df, order, num_partitions)
        .sortWithinPartitions(*within)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_ROW, F.monotonically_increasing_id()),
        "keyed",
    )
    # monotonically_increasing_id is (partition index << 33) + row index.
    local = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    # One count per partition, collected once: bounded by the partition
    # count, never by the data.
    sizes = dict(staged.groupBy(_PART).agg(F.count_if(counted).alias("n")).collect())
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PART) + 1) if offsets else F.lit(0)
    position = (offset + local).cast("long")
    return staged.withColumn(position_col, position if among is None else F.when(among, position)).drop(_PART, _ROW)


def assign_surrogate_keys(
    df: DataFrame,
    order_cols: list[str | Column],
    key_name: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending order of ``order_cols``.

    ``start`` may be a literal or a column of a one-row frame's value already
    joined in; to continue after an existing table pass its maximum + 1.
    The key is the first column of the result.
    """
    positioned = with_positions(df, order_cols, "_position", num_partitions)
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = positioned.withColumn(key_name, (start_col + F.col("_position")).cast("long")).drop("_position")
    return keyed.select(key_name, *[c for c in keyed.columns if c != key_name])


def extend_surrogate_keys(df: DataFrame, published: DataFrame, business_keys: list[str], key_name: str) -> DataFrame:
    """``df`` keyed so that members of the ``published`` dimension keep their
    keys and new ones continue after its greatest key, in order of
    ``business_keys``. Published members that ``df`` lacks stay as they are,
    since stored facts may refer to them."""
    last = published.agg(F.coalesce(F.max(key_name), F.lit(0))).first()[0]
    others = [c for c in df.columns if c not in business_keys]
    stored = published.select(*business_keys, key_name, *[F.col(c).alias(f"_old_{c}") for c in others])
    both = df.withColumn("_given", F.lit(True)).join(stored, business_keys, "full_outer")
    latest = [F.when(F.col("_given"), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in others]
    # Compared once: loads look members up in the result and publish it as well.
    members = materialize(both.select(key_name, *business_keys, *latest), "members")
    added = members.where(F.col(key_name).isNull()).drop(key_name)
    keyed = assign_surrogate_keys(added, business_keys, key_name, start=int(last) + 1)
    columns = [key_name, *df.columns]
    return members.where(F.col(key_name).isNotNull()).select(columns).unionByName(keyed.select(columns))


def rank_below(df: DataFrame, value_col: str, rank_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose value is strictly smaller.

    Ties share a rank. Values are counted per distinct value first, the
    distinct values are positioned globally with a running sum of counts,
    and the ranks are joined back by value.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = with_positions(counts, [value_col], "_vpos", num_partitions)
    # Running count of smaller values: per-partition prefix sums would need the
    # partition id again; a cumulative sum over the positioned values is exact
    # and its window is partitioned by a coarse bucket of positions.
    bucket = F.floor(F.col("_vpos") / F.lit(1 << 20))
    w_in = Window.partitionBy("_bucket").orderBy("_vpos").rowsBetween(Window.unboundedPreceding, -1)
    staged = ordered.withColumn("_bucket", bucket).withColumn(
        "_below_in_bucket", F.coalesce(F.sum("_cnt").over(w_in), F.lit(0))
    )
    bucket_sizes = staged.groupBy("_bucket").agg(F.sum("_cnt").alias("_bsize"))
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = bucket_sizes.select("_bucket", F.coalesce(F.sum("_bsize").over(w_b), F.lit(0)).alias("_boff"))
    # One row per million distinct values: Spark broadcasts it by measured size.
    ranks = staged.join(bucket_offsets, "_bucket").select(
        value_col, (F.col("_boff") + F.col("_below_in_bucket") + 1).cast("long").alias(rank_col)
    )
    return df.join(ranks, value_col, "left")
