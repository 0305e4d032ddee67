"""Constraints as distributed checks that return their violations.

A load publishes nothing while any check returns a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a key part: timestamps as ``yyyy-MM-dd HH:mm:ss``, NULL as ''."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def check_primary_key(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Key values held by more than one row or with a NULL part.

    ``rows`` counts rows with the key; ``distinct_rows`` counts distinct whole
    rows among them, so exact repeats give 1 and conflicting rows more.
    Repeats are collapsed map-side before the key is grouped.
    """
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("rows") > 1) | any_null).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[as_text(F.col(k), dtypes[k]) for k in keys]).alias("key_value"),
        "rows",
        "distinct_rows",
    )


def check_foreign_key(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str
) -> DataFrame:
    """Child values with no equal parent value, with the number of child rows
    holding each. NULL child values pass; matching is exact.

    Child rows are counted per value before the anti join, so a hot value
    (one customer on many orders) travels the shuffle once.
    """
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_value"))
        .agg(F.count(F.lit(1)).cast("long").alias("child_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("_value")).where(F.col("_value").isNotNull())
    return counts.join(parents, "_value", "left_anti").select(
        F.lit(relation).alias("relation"),
        F.col("_value").cast("string").alias("child_value"),
        "child_rows",
    )


def count_violations(df: DataFrame, table_name: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (column, rule) with the number of rows breaking it.

    ``rules`` holds (column, rule name, predicate that is true for a violation);
    all are counted in a single aggregate over the table.
    """
    aggs = [F.count_if(pred).cast("long").alias(f"v{i}") for i, (_, _, pred) in enumerate(rules)]
    wide = df.agg(*aggs)
    items = [
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"v{i}").alias("violations"))
        for i, (c, r, _) in enumerate(rules)
    ]
    return wide.select(F.explode(F.array(*items)).alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.rule", "s.violations"
    )


def orphan_counts(child: DataFrame, child_col: str, parent_keys: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """One row: non-NULL child key values checked and those with no parent."""
    checked = child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
    counts = checked.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col(parent_col).alias("_k")).distinct()
    marked = counts.join(parents.withColumn("_found", F.lit(True)), "_k", "left")
    return marked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphans"),
    ).select(F.lit(relation).alias("relation"), "checked_rows", "orphans")
