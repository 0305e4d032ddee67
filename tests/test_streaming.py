"""Streaming jobs fed in several micro-batches reach the same tables as the
batch queries, and a stopped stream resumes without losing or repeating."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.plans import warehouse
from martwright.plans.model import Marketplace
from martwright.streaming import jobs
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


def write_feed(spark, extract: str, folder: str, parts: int, order_col: str, start: int = 0, stop: int | None = None):
    """Lay the extract out as ``parts`` files in arrival order (the same rows,
    split so the stream sees several micro-batches); parts start..stop only."""
    df = spark.read.parquet(f"{PATH}/{extract}.parquet")
    # A small test table: one ordered window numbers its parts.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(start + 1, (stop or parts) + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return folder


@pytest.fixture(scope="module")
def mp(spark):
    return Marketplace.of(spark, PATH)


def test_current_orders_stream_equals_batch(spark, mp, tmp_path):
    feed = write_feed(spark, "order_headers", f"{tmp_path}/feed", 4, "extracted_at")
    got = jobs.stream_current_orders(spark, PATH, store_dir=f"{tmp_path}/store", source_path=f"{feed}/*", max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(mp.current_orders.collect())


def test_status_counts_and_alerts_stream_equal_batch(spark, mp, tmp_path):
    feed = write_feed(spark, "order_headers", f"{tmp_path}/feed", 3, "extracted_at")
    counts = jobs.stream_daily_status_counts(spark, PATH, store_dir=f"{tmp_path}/s1", source_path=f"{feed}/*", max_files_per_trigger=1)
    expected = mp.current_orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status").agg(
        F.count("*").alias("orders")
    )
    assert sorted(counts.collect()) == sorted(expected.collect())
    alerts = jobs.stream_late_delivery_alerts(spark, PATH, store_dir=f"{tmp_path}/s2", source_path=f"{feed}/*", max_files_per_trigger=1)
    assert alerts.count() == alerts.select("order_id").distinct().count()
    headers = spark.read.parquet(f"{PATH}/order_headers.parquet")
    late = headers.where(F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
    assert alerts.count() == late.select("order_id").distinct().count()


def test_review_scores_stream_ignores_repeats_across_batches(spark, tmp_path):
    feed = write_feed(spark, "order_reviews", f"{tmp_path}/feed", 3, "review_answer_timestamp")
    got = jobs.stream_review_daily_scores(spark, PATH, store_dir=f"{tmp_path}/s", source_path=f"{feed}/*", max_files_per_trigger=1)
    reviews = spark.read.parquet(f"{PATH}/order_reviews.parquet").dropDuplicates(["review_id", "order_id"])
    expected = reviews.groupBy(F.to_date("review_creation_date").alias("review_day")).agg(
        F.count("*").alias("reviews"), F.sum("review_score").alias("score_sum")
    )
    assert sorted((r["review_day"], r["reviews"], r["score_sum"]) for r in got.collect()) == sorted(
        tuple(r) for r in expected.collect()
    )


def test_customer_history_stream_with_split_extracts_equals_batch(spark, mp, tmp_path):
    # Seven parts over four extracts: some extracts are split across micro-batches.
    feed = write_feed(spark, "customer_updates", f"{tmp_path}/feed", 7, "extracted_at")
    got = jobs.stream_customer_history(spark, PATH, store_dir=f"{tmp_path}/s", source_path=f"{feed}/*", max_files_per_trigger=1)
    assert sorted(got.collect()) == sorted(mp.customer_history.collect())


def test_order_fact_stream_resumes_after_a_stop(spark, mp, tmp_path):
    feed = f"{tmp_path}/feed"
    store = f"{tmp_path}/store"
    write_feed(spark, "order_headers", feed, 4, "extracted_at", 0, 2)
    jobs.stream_order_fact(spark, PATH, store_dir=store, source_path=f"{feed}/*", max_files_per_trigger=1)
    write_feed(spark, "order_headers", feed, 4, "extracted_at", 2, 4)
    got = jobs.stream_order_fact(spark, PATH, store_dir=store, source_path=f"{feed}/*", max_files_per_trigger=1)
    expected = warehouse.fact_orders_full(spark, PATH).drop("order_item_SK")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_hourly_purchases_count_each_order_once(spark, mp, tmp_path):
    got = jobs.stream_hourly_purchases_with_watermark(spark, PATH, store_dir=f"{tmp_path}/s")
    assert got.agg(F.sum("purchases")).first()[0] <= mp.current_orders.count()
    assert got.count() == got.select("hour_start").distinct().count()
