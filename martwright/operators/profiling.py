"""Profiling: row counts, exact repeats, distinct values and NULLs per column.

Per-column statistics are computed in one aggregate per table and turned into
one row per column with ``unpivot``, so a table is scanned once whatever its
width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeat_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows_read, distinct_rows (exact repeats collapsed, NULL equal
    to NULL) and repeated_rows.

    Grouping by every column collapses repeats map-side first, so a table made
    of many copies of few rows shuffles little.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows_read",
        "distinct_rows",
        (F.col("rows_read") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def _per_column(df: DataFrame, table_name: str, stats: dict[str, callable]) -> DataFrame:
    """Compute ``stats[name](column)`` for every column in one aggregate and
    return one row per column."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).cast("long").alias("row_count")]
    for i, c in enumerate(columns):
        for stat, fn in stats.items():
            aggs.append(fn(F.col(c)).cast("long").alias(f"{stat}__{i}"))
    wide = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{stat}__{i}").alias(stat) for stat in stats],
        )
        for i, c in enumerate(columns)
    ]
    return (
        wide.select("row_count", F.explode(F.array(*per_column)).alias("s"))
        .select(F.lit(table_name).alias("table_name"), "s.column_name", "row_count", *[f"s.{k}" for k in stats])
    )


def profile_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Row count beside each column's exact distinct non-NULL count and NULL
    count; a column is a candidate key when every row has its own value."""
    out = _per_column(
        df,
        table_name,
        {
            "distinct_values": lambda c: F.count_distinct(c),
            "null_count": lambda c: F.count_if(c.isNull()),
        },
    )
    return out.withColumn(
        "is_candidate_key",
        (F.col("distinct_values") == F.col("row_count")) & (F.col("null_count") == 0),
    )


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and share per column. Empty strings are values, not NULLs."""
    out = _per_column(df, table_name, {"null_count": lambda c: F.count_if(c.isNull())})
    return out.withColumn(
        "null_share", F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))
    )


def profile_values(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, missing and distinct values and, for texts, the
    number of characters in all. Each column is read and grouped on its own, so
    equal values meet before they are shuffled."""

    def of_column(name: str, kind: str) -> DataFrame:
        values = df.select(F.col(name).alias("value")).groupBy("value").agg(F.count("*").alias("n"))
        text = F.coalesce(F.sum(F.char_length("value") * F.col("n")), F.lit(0)) if kind == "string" else F.lit(None)
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_values"),
            text.cast("long").alias("characters"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "*")

    return union_all([of_column(*column) for column in df.dtypes])
