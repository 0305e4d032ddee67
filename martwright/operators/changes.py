"""Row-by-row comparison of two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """The rows in which two versions of a table differ: ``keys``, the
    ``action`` (insert, update or delete) that leads from ``before`` to
    ``after``, and the other columns as ``old`` and ``new``.

    Rows match by ``keys``, which name each row of a version once; missing
    values match each other. Columns in ``ignore`` are shown, but a row that
    differs only there has not changed.
    """
    values = [c for c in before.columns if c not in keys]
    old = before.select(*keys, F.struct(*values).alias("old"))
    new = after.select(*keys, F.struct(*values).alias("new"))
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*keys)
    pairs = both.agg(*[F.any_value(side, F.lit(True)).alias(side) for side in ("old", "new")])
    compared = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values if c not in ignore]
    same = reduce(lambda a, b: a & b, compared, F.lit(True))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~same, "update")
    return pairs.select(*keys, action.alias("action"), "old", "new").where("action IS NOT NULL")
