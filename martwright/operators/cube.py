"""Cubes as explicit grouping sets.

A full cube over n attributes emits 2^n groups per row; reports need a handful
of hierarchical levels, so each level is one grouping set. ``grouping_id``
tells a level's NULL member from a subtotal, and measures are aggregated once
per level from the rows (means are sum / count at each level, never averages
of averages).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouping_sets_cube(
    df: DataFrame,
    levels: dict[str, list[str]],
    attributes: list[str],
    measures: list[Column],
    level_col: str = "level",
) -> DataFrame:
    """Aggregate ``measures`` for every level; one row per member of each level.

    ``levels`` maps a level name to the attributes it groups by (an empty list
    is the grand total). Attributes outside a level are NULL in its rows.
    """
    sets = [[F.col(a) for a in cols] for cols in levels.values()]
    grouped = df.groupingSets(sets, *[F.col(a) for a in attributes]).agg(
        *measures, F.grouping_id().alias("_gid")
    )
    n = len(attributes)
    label = F.lit(None).cast("string")
    for name, cols in levels.items():
        gid = sum(1 << (n - 1 - i) for i, a in enumerate(attributes) if a not in cols)
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
    return grouped.select(label.alias(level_col), *[c for c in grouped.columns if c != "_gid"])
