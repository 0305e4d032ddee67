"""Prepare a corpus for training: reject poor documents, keep one of each group
of near copies, drop documents that hold benchmark items, replace personal
values by pseudonyms and encode what is left.

Each stage takes the documents that the one before kept and returns them with
the same columns; the last adds ``token_ids``. Documents without a doc_id pass
the three filters, as those decide by doc_id; rows that share one stay or go
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.benchmark_leaks import benchmark_leaks
from martwright.llm.bpe import encode_texts, tokenizer_spec
from martwright.llm.near_copies import near_copies
from martwright.llm.pseudonyms import pseudonym_key, pseudonymise
from martwright.llm.queries import table
from martwright.llm.site_quality import document_quality
from martwright.operators.keys import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids of ``dropped``, which is written first, so
    that Spark knows its size when it picks the join."""
    return docs.join(materialize(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, document_quality(docs, table(spark, sf_dir, "labels")).where("NOT keep"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, near_copies(docs).where("doc_id <> component_id"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, benchmark_leaks(docs, table(spark, sf_dir, "benchmark")))


def without_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pseudonymise(docs, pseudonym_key(spark))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_texts(docs, tokenizer_spec())


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("pseudonyms", without_personal_values),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result written and
    read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
