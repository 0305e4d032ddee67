"""Cleaning operators: latest row per key, defaults for NULLs, placeholder
parents for unmatched child keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    An aggregate (``max_by`` over the whole row) rather than a window, so it
    combines map-side and a key with many rows costs no more than its share.
    Rows tied on key and ``order_col`` must be identical.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_row"), F.max(order_col).alias(order_col))
    return picked.select(*keys, order_col, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs in the named columns by fixed values; the rest passes."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def missing_parent_keys(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Distinct non-NULL child key values with no parent row, as ``parent_key``."""
    keys = child.select(F.col(child_key).alias(parent_key)).where(F.col(parent_key).isNotNull()).distinct()
    return keys.join(parent.select(parent_key), parent_key, "left_anti")


def backfill_parents(
    parent: DataFrame, parent_key: str, child: DataFrame, child_key: str, defaults: dict[str, object]
) -> DataFrame:
    """The parent table plus one placeholder row per missing child key.

    Placeholder rows take ``defaults`` for every other parent column (columns
    not named get NULL). NULL child keys add nothing.
    """
    missing = missing_parent_keys(parent, parent_key, child, child_key)
    filled = missing.select(
        *[
            F.col(parent_key) if c == parent_key else F.lit(defaults.get(c)).cast(parent.schema[c].dataType).alias(c)
            for c in parent.columns
        ]
    )
    return parent.unionByName(filled)
