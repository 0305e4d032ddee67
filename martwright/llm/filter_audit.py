"""How filters of a corpus overlap, whatever order they run in.

One pass of a byte transducer takes all measures of a text. What a byte means
depends only on its own class and on whether a word was open before it, so the
machine has two states, and the state after a byte follows from that byte: all
bytes can take their step at once, by table lookup. The words that the machine
marks go into a hash table that compares the bytes of words with equal hashes.

Every document is then one of few cases: which filters it fails, and its part
and labels. Orders of filters are compared on the counts of these cases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"

_OPENS, _CLOSES, _CODE_POINT, _CAPITAL, _SYMBOL = 1, 2, 4, 8, 16


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1: within a word) and what the machine emits
    for each state before it and byte."""
    byte = np.arange(256)
    state = (~np.isin(byte, list(SPACES))).astype(np.uint8)
    emits = np.zeros((2, 256), np.uint8)
    emits[:, (byte & 0xC0) != 0x80] |= _CODE_POINT
    emits[:, (byte >= ord("A")) & (byte <= ord("Z"))] |= _CAPITAL
    emits[:, list(SYMBOLS)] |= _SYMBOL
    emits[0, state == 1] |= _OPENS
    emits[1, state == 0] |= _CLOSES
    return state, emits


_STATE, _EMITS = _transducer()


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a text."""
    data = np.frombuffer(text, np.uint8)
    state = _STATE[data]
    before = np.concatenate([[0], state[:-1]]).astype(np.uint8) if len(data) else state
    emitted = _EMITS.reshape(-1)[(before.astype(np.uint16) << 8) | data]
    opens = np.flatnonzero(emitted & _OPENS).tolist()
    closes = np.flatnonzero(emitted & _CLOSES).tolist()
    if len(closes) < len(opens):
        closes.append(len(data))
    count = lambda event: int(np.count_nonzero(emitted & event))
    return len(opens), len(set(map(text.__getitem__, map(slice, opens, closes)))), count(_CAPITAL), count(_CODE_POINT), count(_SYMBOL)


def text_measures(documents: DataFrame) -> DataFrame:
    """For each document its measures and its text's SHA-256, by which equal
    texts are found."""
    names = ["doc_id", "lang", "digest", "words", "distinct_words", "capitals", "code_points", "symbols"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(2)]
            found = zip(*map(measures, texts)) if texts else [[]] * 5
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), digests, *(pa.array(c, pa.int64()) for c in found)], names)

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")), "text")
    return rows.mapInArrow(measure, "doc_id long, lang string, digest binary, " + ", ".join(f"{n} long" for n in names[3:]))


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The number of documents of each case: ``part`` (the language),
    ``failed`` (one bit for each filter, A the lowest), ``good`` and ``toxic``
    (by their labels).

    Copies are counted, not listed: texts are grouped by digest within each
    case first, so no task sees a row for each copy of a frequent text.
    """
    fails = [
        F.col("words") < FEWEST_WORDS,
        100 * F.col("distinct_words") < LEAST_DISTINCT_PERCENT * F.col("words"),
        100 * F.col("capitals") > MOST_CAPITAL_PERCENT * F.col("code_points"),
        F.col("symbols") > 0,
    ]
    failed = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = text_measures(documents).select("doc_id", F.col("lang").alias("part"), "digest", failed.alias("failed"))
    case = ["part", "failed", "good", "toxic"]
    marked = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    texts = marked.groupBy("digest", *case).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    # A text has at most one row here for each language and pair of labels.
    original = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *case)) == 1
    kept = texts.withColumn("kept", original.cast("int"))
    copy = F.when(F.col("copy"), F.col("failed") + (1 << len(fails))).otherwise(F.col("failed"))
    split = F.explode(F.array(F.struct(F.lit(False).alias("copy"), F.col("kept").cast("long").alias("n")), F.struct(F.lit(True).alias("copy"), (F.col("n") - F.col("kept")).alias("n"))))
    counted = kept.select(*case, split.alias("s")).select(*case, "s.*").where("n > 0")
    return counted.withColumn("failed", copy).groupBy(case).agg(F.sum("n").alias("n"))


def outcomes() -> list[tuple]:
    """What becomes of a document at each step of each order of the filters,
    for each set of filters that it fails: a table of fixed size."""
    rows, orders = [], factorial(len(FILTERS))
    for failed in range(1 << len(FILTERS)):
        fails = {f for i, f in enumerate(FILTERS) if failed >> i & 1}
        for order in permutations(FILTERS):
            gone = False
            for step, name in enumerate(order, 1):
                hit = name in fails
                removed, redundant, gone = hit and not gone, hit and gone, gone or hit
                # Of all orders, each filter that it fails comes first in an equal share.
                share = orders // len(fails) if hit else 0
                rows.append((failed, "".join(order), step, int(not gone), int(removed), int(redundant), int(fails == {name}), share))
    return rows


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order of all filters, for
    each language (``part``; a missing one is empty).

    The filters: A, under 200 words; B, fewer than half of the words distinct;
    C, over 3 % capitals; D, any of ``#$%&*|``; E, the text of a document with a
    smaller doc_id. ``kept`` documents are left after the step, ``removed`` ones
    go here; ``redundant`` ones fail this filter but were gone; ``unique_fails``
    fail no other. ``good_lost`` and ``toxic_lost`` are removed documents with
    these labels. ``shapley`` sums what the filter removes over all orders.

    A missing text is empty. Of rows that share the smallest doc_id of a text
    one counts as the original. Texts of any length are measured whole, columns
    besides ``doc_id``, ``text`` and ``lang`` are ignored, and an empty table
    has no parts.
    """
    fates = documents.sparkSession.createDataFrame(
        outcomes(), "failed int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int"
    )
    n, total = F.col("n"), lambda value: F.sum(value).cast("long")
    return (
        failed_filters(documents, labels)
        .join(F.broadcast(fates), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            *[total(n * F.col(c)).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")],
            total(F.when(F.col("good"), n * F.col("removed")).otherwise(0)).alias("good_lost"),
            total(F.when(F.col("toxic"), n * F.col("removed")).otherwise(0)).alias("toxic_lost"),
            total(n * F.col("shapley")).alias("shapley"),
        )
    )
