"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.keys import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``,
    both long): columns ``node`` and ``component``. Rows with a NULL end and
    loops are ignored; repeated edges count once.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, so the rounds grow with the logarithm of the
    longest path. Labels are written after each round; only the number of
    changed labels comes back. Edges should give nodes a bounded degree.
    """
    proper = edges.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = materialize(proper.union(proper.select("b", "a")).distinct(), "links")
    labels = materialize(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (
            links.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        beyond = labels.select(F.col("node").alias("step"), F.col("component").alias("beyond"))
        moved = materialize(
            stepped.join(beyond, "step").select("node", F.least("step", "beyond").alias("component"), "old"), "labels"
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
