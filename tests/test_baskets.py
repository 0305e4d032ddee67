"""Products bought together, with orders far larger than usual."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from martwright.plans.baskets import pairs_in_groups


def test_every_pair_of_small_and_very_large_groups(spark):
    groups = {"single": 1, "two": 2, "some": 37, "edge": 50, "next": 51, "thousands": 2_000}
    rows = [(name, f"m{i:05}") for name, size in groups.items() for i in range(size)]
    held = spark.createDataFrame(rows, "g string, m string").repartition(4)
    pairs = pairs_in_groups(held, "g", "m", block=50)
    found = {(r.a, r.b): r["count"] for r in pairs.groupBy("a", "b").count().collect()}
    members = [[f"m{i:05}" for i in range(size)] for size in groups.values()]
    assert found == Counter(pair for names in members for pair in combinations(names, 2))
