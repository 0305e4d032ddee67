"""SimHash groups and connected components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from martwright.llm import near_copies as nc
from martwright.llm.components import connected_components
from tests.conftest import data_dir


def _components(nodes, linked) -> dict[int, int]:
    """The smallest node reachable from each, by search from every node."""
    found: dict[int, int] = {}
    for start in sorted(nodes):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [other for other in nodes if other not in found and linked(node, other)]
    return found


def _slow_simhash(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "One two THREE Äpfel", "a b a b a b a b", "x y z\tw\nv " * 40_000])
def test_fingerprint_of_a_text(text):
    assert nc.simhash(text) % 2**64 == _slow_simhash(text)


def test_groups_of_documents_equal_all_pairs(spark):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-5, None), (-4, ""), (-3, "\t")], documents.schema)
    rows = nc.near_copies(documents.union(extra)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {r.doc_id: nc.simhash(r.text) % 2**64 for r in documents.union(extra).collect()}
    expected = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows} == expected


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_exactly_what_lies_within_the_distance(spark, distance):
    rnd = random.Random(distance)
    centres = [rnd.getrandbits(64) for _ in range(6)]
    values = {c for c in centres}
    while len(values) < 150:
        value = rnd.choice(sorted(values))
        for _ in range(rnd.randrange(1, 5)):
            value ^= 1 << rnd.randrange(64)
        values.add(value)
    ids = dict(enumerate(sorted(values)))
    rows = [(nc._signed(v), i) for i, v in ids.items()]
    found = connected_components(nc.links(spark.createDataFrame(rows, "print long, id long"), distance))
    labels = {i: i for i in ids} | {r.node: r.component for r in found.collect()}
    assert labels == _components(ids, lambda a, b: (ids[a] ^ ids[b]).bit_count() <= distance)


def test_components_of_long_paths_loops_and_missing_ends(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    edges = [*path, (7, 7), (None, 3), (5, 3), (3, 5), (3, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 5: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_documents_and_rows_without_id(spark):
    assert nc.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = nc.near_copies(spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "q r s t")], "doc_id long, text string")).collect()
    assert sorted((r.component_id for r in rows), key=str) == [4, 4, None]
