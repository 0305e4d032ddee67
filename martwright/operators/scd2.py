"""Type 2 history: classify incoming rows, close replaced versions, add new ones.

Any number of batches (one per extract time) is applied in one pass. Per
business key the current version and the incoming rows are ordered by batch
time; the version current before a batch is always the key's previous state
(an unchanged row equals it, a changed or new row became it), so a ``lag``
over a window partitioned by the business key classifies every row, and a
``lead`` over the resulting versions closes them. Each key holds only a few
rows, so the window partitions stay small however large the table grows.
New versions take dense keys after the dimension's maximum, in (batch, key)
order, which equals applying the batches one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.keys import assign_surrogate_keys, materialize


@dataclass(frozen=True)
class HistorySpec:
    """Column names of a versioned dimension."""

    surrogate_key: str
    business_key: str
    tracked: tuple[str, ...]
    start: str = "start_date"
    end: str = "end_date"
    current: str = "is_current"


def _same(tracked: tuple[str, ...], prefix: str) -> Column:
    cond = F.lit(True)
    for c in tracked:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def _states(dim: DataFrame, incoming: DataFrame, spec: HistorySpec, batch_col: str) -> DataFrame:
    """Current versions and incoming rows of each key in applying order, with
    the previous state's attributes beside each row."""
    current = dim.where(F.col(spec.current) == 1).select(
        F.col(spec.business_key).alias("_key"),
        *[F.col(c) for c in spec.tracked],
        F.lit(0).alias("_stage"),
        F.col(spec.start).alias("_at"),
        F.col(spec.surrogate_key).alias("_sk"),
    )
    rows = incoming.select(
        F.col(spec.business_key).alias("_key"),
        *[F.col(c) for c in spec.tracked],
        F.lit(1).alias("_stage"),
        F.col(batch_col).alias("_at"),
        F.lit(None).cast("long").alias("_sk"),
    ).distinct()
    w = Window.partitionBy("_key").orderBy("_stage", "_at")
    return current.unionByName(rows).select(
        "*",
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
        *[F.lag(F.col(c)).over(w).alias(f"_prev_{c}") for c in spec.tracked],
    )


def classify_changes(dim: DataFrame, incoming: DataFrame, spec: HistorySpec, batch_col: str) -> DataFrame:
    """Label each distinct incoming (key, batch) row 'new', 'changed' or
    'unchanged' against the version current just before its batch. Tracked
    attributes compare exactly and NULL-safely."""
    states = _states(dim, incoming, spec, batch_col).where(F.col("_stage") == 1)
    change = (
        F.when(F.col("_has_prev").isNull(), F.lit("new"))
        .when(_same(spec.tracked, "_prev_"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return states.select(
        F.col("_key").alias(spec.business_key), F.col("_at").alias(batch_col), *spec.tracked, change.alias("change_type")
    )


def apply_history(dim: DataFrame, incoming: DataFrame, spec: HistorySpec, batch_col: str) -> DataFrame:
    """The dimension after applying every batch of ``incoming`` in ascending
    ``batch_col`` order (type 2: nothing is overwritten).

    Versions already closed pass through. A changed key's current version is
    closed at the batch time; the new version starts then and stays current
    until a later batch replaces it. Keys absent from a batch are untouched;
    applying a batch again changes nothing.
    """
    states = _states(dim, incoming, spec, batch_col)
    opens_version = (F.col("_stage") == 0) | F.col("_has_prev").isNull() | ~_same(spec.tracked, "_prev_")
    versions = states.where(opens_version)
    w = Window.partitionBy("_key").orderBy("_stage", "_at")
    # Computed once: the kept and the new versions are both read from it.
    versions = materialize(versions.withColumn("_next", F.lead("_at").over(w)))

    kept = versions.where(F.col("_stage") == 0)
    fresh = versions.where(F.col("_stage") == 1)

    max_key = dim.agg(F.coalesce(F.max(spec.surrogate_key), F.lit(0)).alias("m")).first()["m"]
    fresh_keyed = assign_surrogate_keys(
        fresh.drop("_sk"), ["_at", "_key"], spec.surrogate_key, start=int(max_key) + 1
    )

    def finish(df: DataFrame, key_col: Column) -> DataFrame:
        return df.select(
            key_col.alias(spec.surrogate_key),
            F.col("_key").alias(spec.business_key),
            *spec.tracked,
            F.col("_at").alias(spec.start),
            F.col("_next").alias(spec.end),
            F.when(F.col("_next").isNull(), 1).otherwise(0).cast("int").alias(spec.current),
        )

    history = dim.where(F.col(spec.current) != 1)
    reopened = finish(kept, F.col("_sk"))
    added = finish(fresh_keyed, F.col(spec.surrogate_key))
    return history.unionByName(reopened.select(*dim.columns)).unionByName(added.select(*dim.columns))


def rollback_history(dim: DataFrame, spec: HistorySpec, since) -> DataFrame:
    """Undo every batch at or after ``since``: drop the versions those batches
    added and reopen the versions they closed. Used to re-apply a batch whose
    rows arrived in parts."""
    kept = dim.where(F.col(spec.start) < F.lit(since))
    reopen = F.col(spec.end).isNotNull() & (F.col(spec.end) >= F.lit(since))
    return kept.select(
        *[
            F.when(reopen, F.lit(None)).otherwise(F.col(c)).cast(dim.schema[c].dataType).alias(c)
            if c == spec.end
            else F.when(reopen, F.lit(1)).otherwise(F.col(c)).cast("int").alias(c)
            if c == spec.current
            else F.col(c)
            for c in dim.columns
        ]
    )
