"""Jobs over the tables of a corpus folder (``documents``, ``labels``,
``benchmark`` and ``pages``, each ``<name>.parquet``), one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import (
    benchmark_leaks,
    bpe,
    filter_audit,
    near_copies,
    page_text,
    piece_counts,
    pseudonyms,
    site_quality,
    source_divergence,
    token_files,
    toxic_passages,
    web_archives,
)
from martwright.session import new_scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return bpe.encode_and_decode(table(spark, data_dir, "documents"), bpe.tokenizer_spec(tokenizer_dir))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, to plan training runs."""
    return piece_counts.count_pieces(table(spark, data_dir, "documents"), piece_counts.piece_model(tokenizer_dir))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, by its text and its site."""
    return site_quality.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal values. Whoever knows the
    key can undo them; by default it is the session's secret one."""
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents"), key or pseudonyms.pseudonym_key(spark))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and toxic passages of each document; a fifth of the labels is
    held out to judge the model by."""
    return toxic_passages.held_out_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(table(spark, data_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, exchanged values included."""
    return benchmark_leaks.benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all web pages in ``folder`` (or a new scratch folder) and list
    the archives' records as read back."""
    return web_archives.archive_pages(table(spark, data_dir, "pages"), folder or new_scratch_path(spark, "archives"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.source_divergence(table(spark, data_dir, "documents"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter removes in each order of all filters."""
    return filter_audit.filter_interactions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def documents_in_token_files(spark: SparkSession, data_dir: str, folder: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in ``folder`` (or a new scratch
    folder) and list the documents as read back."""
    spec = bpe.tokenizer_spec(tokenizer_dir, "byte_bpe_50k.json")
    files = token_files.write_token_files(table(spark, data_dir, "documents"), folder or new_scratch_path(spark, "token-files"), spec)
    return token_files.read_token_files(files)
