"""Near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints within d bits differ in at most d of their eight bytes, so
they share at least 8 - d bytes at the same places. An inverted index holds
each distinct fingerprint under every choice of 8 - d positional bytes: those
that reach the minimum count of shared bytes with another meet in a posting,
the others are dropped. A posting of six bytes leaves two free, so it holds at
most 65,536 fingerprints however many texts there are.

What is left is verified bit by bit without forming the pairs of a group: each
fingerprint is sent to all values within half the distance, and two of them
meet at a value exactly if they are within the whole distance. All that meet
there link to the smallest, so links grow with the fingerprints, not with
their square. Copies share a fingerprint and count once throughout.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import connected_components
from martwright.operators.keys import materialize

BITS, BYTES, SEED = 64, 8, 42
_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = 3) -> int:
    """The signed 64-bit fingerprint of a text: bit i is set if over half of
    the shingles' hashes have it. Letters A-Z are lower-cased, words stand
    between ASCII white space, shingles are ``words`` words joined by one
    space, repeats included; a shorter text is one shingle, one without words
    has fingerprint 0."""
    parts = (text or "").encode("utf-8").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words, len(parts)) - 1
    spans = list(zip(starts[: len(parts) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), _AT_ONCE):
        part = spans[at : at + _AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """``simhash`` as a column of long; a missing text counts as empty."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return prints(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(most: int) -> list[tuple[int, int]]:
    """Masks that flip up to ``most`` bits, with their number of bits."""
    return [(_signed(sum(1 << i for i in bits)), n) for n in range(most + 1) for bits in combinations(range(BITS), n)]


def links(groups: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (columns
    ``print`` and ``id``) that join all within ``max_distance`` bits."""
    kept = [
        F.lit(_signed(sum(0xFF << (8 * place) for place in places)))
        for places in combinations(range(BYTES), BYTES - max_distance)
    ]
    postings = (
        groups.select(F.explode(F.array(*kept)).alias("places"), "print", "id")
        .groupBy("places", F.col("places").bitwiseAND(F.col("print")).alias("shared"))
        .agg(F.collect_list(F.struct("print", "id")).alias("members"))
        .where(F.size("members") > 1)
    )
    candidates = postings.select(F.explode("members").alias("m")).select("m.*").distinct()
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = F.array(*[F.struct(F.lit(mask).alias("mask"), F.lit(n <= near).alias("near")) for mask, n in _flips(far)])
    met = (
        candidates.select("print", "id", F.explode(flips).alias("flip"))
        .groupBy(F.col("print").bitwiseXOR(F.col("flip.mask")).alias("at"))
        .agg(F.min(F.when(F.col("flip.near"), F.col("id"))).alias("a"), F.collect_list("id").alias("members"))
        .where((F.size("members") > 1) & F.col("a").isNotNull())
    )
    return met.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def near_copies(documents: DataFrame, words: int = 3, max_distance: int = 2) -> DataFrame:
    """The group of near copies of every document: ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    reachable over links of at most ``max_distance`` (1 to 4) differing bits.
    A row without doc_id stays in the result with its group's smallest id, or
    NULL if the group has none."""
    prints = materialize(documents.select("doc_id", fingerprint(F.col("text"), words).alias("print")), "fingerprints")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("id"))
    found = connected_components(links(groups.where("id IS NOT NULL"), max_distance))
    classes = groups.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
