"""Schema enforcement, CSV reading and the versioned table store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.operators.integrity import check_primary_key
from martwright.sources.extracts import SchemaMismatch, read_csv, read_extract
from martwright.sources.schemas import RAW_EXTRACTS
from martwright.sources.store import PublishRefused, TableStore
from tests.conftest import data_dir


def test_extract_with_a_changed_type_fails(spark, scratch):
    good = spark.read.parquet(f"{data_dir('sf0.001')}/sellers.parquet")
    good.withColumn("seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("string")).write.parquet(
        f"{scratch}/sellers.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_extract(spark, scratch, "sellers")


def test_extract_with_a_missing_column_fails(spark, scratch):
    good = spark.read.parquet(f"{data_dir('sf0.001')}/sellers.parquet")
    good.drop("seller_state").write.parquet(f"{scratch}/sellers.parquet")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, scratch, "sellers")


def test_declared_extracts_read(spark):
    for name, schema in RAW_EXTRACTS.items():
        assert read_extract(spark, data_dir("sf0.001"), name).schema == schema


def test_csv_quotes_commas_line_breaks_and_zip_zeros(spark, scratch):
    # A made-up seller row with awkward text.
    text = 'seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,"sao ""x"", paulo\nnorte",SP\n'
    path = f"{scratch}/sellers.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_csv(spark, path, RAW_EXTRACTS["sellers"]).collect()
    assert len(rows) == 1
    assert rows[0]["seller_zip_code_prefix"] == 1037
    assert rows[0]["seller_city"] == 'sao "x", paulo\nnorte'


def test_store_publishes_all_or_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    store.publish({"t": a, "u": a}, state={"mark": 1})
    assert store.read("t").count() == 1 and store.state() == {"mark": 1}
    bad = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(PublishRefused):
        store.publish_checked({"t": bad, "u": bad}, lambda w: [check_primary_key(w["t"], ["k"], "t")], state={"mark": 2})
    assert store.read("t").count() == 1 and store.read("u").count() == 1 and store.state() == {"mark": 1}
    store.publish({"t": a}, mode="append", state={"mark": 3})
    assert store.read("t").count() == 2 and store.state() == {"mark": 3}


def test_a_run_stopped_before_its_commit_leaves_nothing_visible(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, "x")], "k int, v string")
    store.publish({"t": first}, state={"mark": 1})
    # A run that wrote its data and stopped before committing.
    orphan = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    store.write_run({"t": orphan}, store.next_run_id())
    assert sorted(store.read("t").collect()) == sorted(first.collect()) and store.state() == {"mark": 1}
    # The rerun takes the same run number and replaces the stray folder.
    store.publish({"t": orphan}, mode="append", state={"mark": 2})
    assert sorted(r["k"] for r in store.read("t").collect()) == [1, 2, 3] and store.state() == {"mark": 2}
