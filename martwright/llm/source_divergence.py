"""How the sources of a corpus differ in their words.

Texts are cut into terms where they are read. A task counts the terms of many
texts together, so that a term makes one row for all of them, with its counts by
source in a list. A text is never divided between tasks: the documents that hold
a term add up, and the rows of rare terms are left out before counts are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.keys import materialize

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Lower-cases A-Z and makes a space of each other ASCII character that is no
letter. No byte of a longer UTF-8 character is below 128."""

_BYTES_TOGETHER = 1 << 25

TERMS_TOGETHER = 4096
"""About so many terms are compared between all sources at once."""


def _counted(documents: pa.Table) -> pa.RecordBatch:
    """The rows of ``counted_terms`` for ``lang``, ``source`` and ``text``."""
    langs, sources, texts = (documents[c].combine_chunks() for c in ("lang", "source", "text"))
    _, ends, letters = texts.buffers()
    plain = pa.py_buffer((letters.to_pybytes() if letters else b"").translate(_TERM_BYTES))
    cut = pc.ascii_split_whitespace(pa.Array.from_buffers(texts.type, len(texts), [None, ends, plain], offset=texts.offset))
    terms = cut.flatten().dictionary_encode()
    langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
    # Texts are numbered by language and source, so sorted places keep both together.
    order = np.lexsort((sources.indices, langs.indices))
    lang, source = langs.indices.to_numpy()[order], sources.indices.to_numpy()[order]
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    places = terms.indices.to_numpy().astype(np.int64) * len(order) + np.repeat(number, pc.list_value_length(cut).to_numpy())
    # White space at either end of a text leaves an empty term there.
    places = np.sort(places[terms.indices.to_numpy() != terms.dictionary.index("").as_py()])
    in_text = np.flatnonzero(np.diff(places, prepend=-1))
    term, text = np.divmod(places[in_text], len(order))
    changed = np.diff(term, prepend=-1) != 0
    changed_lang = changed | (np.diff(lang[text], prepend=-1) != 0)
    starts = np.flatnonzero(changed_lang | (np.diff(source[text], prepend=-1) != 0))
    n = np.diff(in_text[starts], append=len(places))
    rows = np.flatnonzero(changed_lang[starts])
    first = starts[rows]
    counts = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(source[text[starts]])), pa.array(n)], ["source", "n"])
    columns = [
        langs.dictionary.take(pa.array(lang[text[first]])),
        terms.dictionary.take(pa.array(term[first])),
        pa.array(np.diff(first, append=len(in_text))),
        pa.ListArray.from_arrays(pa.array(np.append(rows, len(starts)).astype(np.int32)), counts),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "counts"])


def counted_terms(documents: DataFrame) -> DataFrame:
    """Terms counted by ``lang``, in one or more rows each: the ``documents`` that
    hold it and its occurrences in each source (``counts``)."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
            # Batches of long texts are counted in parts.
            cuts = [0, *(np.flatnonzero(np.diff(size // _BYTES_TOGETHER)) + 1).tolist(), len(size)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    waiting.append(batch.slice(start, end - start))
                    held += int(size[end - 1] - (size[start - 1] if start else 0))
                if held >= _BYTES_TOGETHER:
                    yield _counted(pa.Table.from_batches(waiting))
                    waiting, held = [], 0
        if waiting:
            yield _counted(pa.Table.from_batches(waiting))

    rows = _groups(documents, F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(counts, "lang string, term string, documents long, counts array<struct<source: string, n: long>>")


def _groups(documents: DataFrame, *columns: Column) -> DataFrame:
    return documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], *columns)


def term_counts(documents: DataFrame, least_documents: int = 30) -> DataFrame:
    """The terms in at least ``least_documents`` documents of their language:
    ``lang``, ``source``, ``term`` and ``n`` (occurrences)."""
    counted = materialize(counted_terms(documents), "counted-terms")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    # Written, the kept terms have a known size, so Spark can leave out the others before it moves their counts.
    kept = materialize(kept.select("lang", "term"), "kept-terms")
    found = counted.select("lang", "term", "counts").join(kept, ["lang", "term"]).repartition("lang", "term")
    return found.select("lang", "term", F.inline("counts")).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in parts per billion plus one, in whole numbers:
    every term counts five more than it occurs."""
    top = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    return F.call_function("div", top, (total + 5 * terms).cast("decimal(20,0)")) + 1


def _distances(key, shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of the terms' shares for every two sources."""
    groups, columns = sources.to_pandas().sort_values("source"), shares.to_pandas()
    rows = groups["source"].searchsorted(columns["source"])
    terms, at = np.unique(columns["term"], return_inverse=True)
    matrix = np.repeat(groups["absent"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    matrix[rows, at] = columns["p"]
    names, made = groups["source"].to_numpy(), []
    for i, row in enumerate(matrix):
        others = np.arange(len(names)) != i
        made.append(pd.DataFrame({"lang": key[0].as_py(), "source": names[i], "item": names[others], "value": np.abs(matrix - row).sum(axis=1)[others]}))
    return pa.Table.from_pandas(pd.concat(made), preserve_index=False)


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """For each language and source how much it differs from every other source
    of the language (``part`` is ``pair``, ``item`` the other source) and which
    terms it uses most beyond the language's share (``term``, the ``top`` first).

    ``value`` is a difference of smoothed shares in parts per billion, for pairs
    summed over all terms of the language. ``rank`` orders a group's items, the
    greatest value first, equal ones by item.

    A missing text, language or source is empty. Rows count as documents
    whatever their doc_id, other columns are ignored, and texts of any length
    are read whole. A source without terms still has pairs; an empty table has
    no rows.
    """
    terms = materialize(term_counts(documents, least_documents), "term-counts")
    in_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("all_n"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = (
        _groups(documents).distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "all_n", "source_n"])
    )
    groups = materialize(groups, "groups")
    scored = terms.join(in_lang, ["lang", "term"]).join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("source_n"), F.col("terms")))
    above = F.col("p") - share(F.col("lang_n"), F.col("all_n"), F.col("terms"))
    marked = scored.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")

    # Every block of terms meets all sources of its language.
    n_blocks = F.expr(f"terms div {TERMS_TOGETHER} + 1")
    shares = scored.select("lang", F.pmod(F.xxhash64("term"), n_blocks).alias("block"), "source", "term", "p")
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("source_n"), F.col("terms"))).alias("absent")
    each = groups.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block"), "source", absent)
    parts = shares.groupBy("lang", "block").cogroup(each.groupBy("lang", "block")).applyInArrow(_distances, "lang string, source string, item string, value long")
    # Languages without terms have pairs too.
    zeros = groups.where("terms = 0").select("lang", "source").alias("a").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = parts.unionByName(zeros).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(marked.select("*", rank).where(F.col("rank") <= top))
