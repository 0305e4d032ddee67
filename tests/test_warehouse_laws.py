"""Laws of the warehouse loads over the regular and the odd test data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.plans import source_db, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.schemas import FACT_ORDERS
from martwright.sources.store import TableStore
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_loaded_plus_rejected_equals_joined(spark, folder):
    mp = Marketplace.of(spark, data_dir(folder))
    joined = mp.orders_imputed.join(mp.items, "order_id").count()
    assert mp.fact_orders.count() + mp.fact_orders_rejects.count() == joined
    keys = mp.fact_orders.select("order_item_SK").agg(F.min("order_item_SK"), F.max("order_item_SK"), F.count("*")).first()
    assert (keys[0], keys[1]) == (1, keys[2])


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_payments_grain(spark, folder):
    mp = Marketplace.of(spark, data_dir(folder))
    per_order = mp.dim_order_payments.groupBy("orderID_BK").count()
    expected = (
        mp.fact_orders.join(per_order, "orderID_BK").agg(F.sum("count")).first()[0]
    )
    assert mp.fact_orders_all_payments.count() == expected
    assert mp.fact_orders_all_payments.select("orderID_BK", "order_item_BK", "payment_sequential").distinct().count() == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_has_one_current_version_and_no_overlaps(spark, folder):
    hist = Marketplace.of(spark, data_dir(folder)).customer_history
    assert hist.groupBy("customerID_BK").agg(F.sum("is_current").alias("c")).where("c <> 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(b, (F.col("a.customerID_BK") == F.col("b.customerID_BK")) & (F.col("a.customerID_SK") < F.col("b.customerID_SK"))).where(
        (F.col("a.start_date") < F.coalesce(F.col("b.end_date"), F.lit(dt.datetime(9999, 1, 1))))
        & (F.col("b.start_date") < F.coalesce(F.col("a.end_date"), F.lit(dt.datetime(9999, 1, 1))))
    )
    assert overlap.count() == 0


def test_history_published_extract_by_extract_equals_one_pass(spark, scratch):
    path = data_dir("sf0.01")
    published = warehouse.customer_history_scd2(spark, path, store_dir=scratch)
    assert sorted(published.collect()) == sorted(Marketplace.of(spark, path).customer_history.collect())
    runs = len(TableStore(spark, scratch).committed_runs())
    warehouse.customer_history_scd2(spark, path, store_dir=scratch)
    assert len(TableStore(spark, scratch).committed_runs()) == runs


def test_incremental_load_equals_full_load_split_at_the_watermark(spark, scratch):
    path = data_dir("sf0.01")
    mp = Marketplace.of(spark, path)
    added = warehouse.fact_orders_incremental(spark, path, store_dir=scratch)
    store = TableStore(spark, scratch)
    first_mark = dt.datetime.fromisoformat(store.manifest()[0]["state"].split('"watermark": "')[1].split('"')[0])
    cols = [c for c in FACT_ORDERS.fieldNames() if c != "order_item_SK"]
    later = mp.lines.where(F.col("reason").isNull() & (F.col("_purchase_ts") > F.lit(first_mark))).select(*cols)
    assert sorted(added.select(*cols).collect()) == sorted(later.collect())
    first_max = store.manifest()[0]
    assert added.agg(F.min("order_item_SK")).first()[0] == int(first_max["state"].split('"max_order_item_SK": ')[1].split("}")[0].split(",")[0]) + 1
    state = store.state()
    again = warehouse.load_order_fact(store, mp, mp.raw("order_headers"))
    assert again is None and store.state() == state


def test_warehouse_run_publishes_together_and_reruns_change_nothing(spark, scratch):
    path = data_dir("sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_load_run(spark, path, store_dir=scratch).collect()}
    mp = Marketplace.of(spark, path)
    assert counts["Fact_orders"] == mp.fact_orders.count()
    assert counts["Fact_orders_rejects"] == mp.fact_orders_rejects.count()
    assert counts["Dim_customer"] == mp.customer_history.count()
    assert counts["Dim_Date"] == 3654 and counts["Dim_Time"] == 86400 and counts["Watermark"] == 1
    runs = TableStore(spark, scratch).committed_runs()
    again = {r["table_name"]: r["row_count"] for r in warehouse.warehouse_load_run(spark, path, store_dir=scratch).collect()}
    assert again == counts and TableStore(spark, scratch).committed_runs() == runs


@pytest.mark.parametrize("folder", FOLDERS)
def test_source_database_laws(spark, folder, scratch):
    path = data_dir(folder)
    mp = Marketplace.of(spark, path)
    result = {r["table_name"]: (r["rows_kept"], r["rows_quarantined"]) for r in source_db.build_source_database(spark, path, scratch).collect()}
    inputs = {name: df.count() for name, df in source_db.source_tables(mp).items()}
    for name, (kept, quarantined) in result.items():
        assert kept + quarantined == inputs[name]
    store = TableStore(spark, scratch)
    written = {t: store.read(t) for t in source_db.SOURCE_TABLES}
    assert all(check.count() == 0 for check in source_db.source_checks(written))
    assert "customer_unique_id" not in written["customers"].columns


def test_ingest_counts_rows_and_repeats(spark, scratch):
    path = data_dir("odd")
    rows = {r["table_name"]: r for r in source_db.ingest_raw_extracts(spark, path, scratch).collect()}
    for name in rows:
        raw = spark.read.parquet(f"{path}/{name}.parquet")
        assert rows[name]["rows_read"] == raw.count()
        assert rows[name]["distinct_rows"] == raw.distinct().count()
        assert rows[name]["repeated_rows"] == rows[name]["rows_read"] - rows[name]["distinct_rows"]


def test_incremental_missed_orders_are_old_purchases_extracted_late(spark):
    path = data_dir("sf0.01")
    missed = warehouse.incremental_missed_orders(spark, path).collect()
    cutoff = warehouse.FIRST_RUN_EXTRACTED_UNTIL
    assert all(r["extracted_at"] > cutoff for r in missed)
    assert {r["kind"] for r in missed} <= {"late", "changed"}


def test_single_jobs_publish_what_they_return(spark, tmp_path):
    path = data_dir("sf0.001")
    mp = Marketplace.of(spark, path)
    store_dir = str(tmp_path)
    facts = warehouse.fact_orders_full(spark, path, store_dir=store_dir)
    assert sorted(facts.collect()) == sorted(mp.fact_orders.collect())
    reviews = warehouse.fact_reviews_full(spark, path, store_dir=store_dir)
    assert reviews.count() == mp.fact_reviews.count()
    mark = warehouse.load_watermark(spark, path, store_dir=store_dir).first()
    assert mark["fact_rows"] == mp.fact_orders.count()
    orders = source_db.current_orders(spark, path, store_dir=store_dir)
    again = source_db.current_orders(spark, path, store_dir=store_dir)
    assert sorted(again.collect()) == sorted(orders.collect()) == sorted(mp.current_orders.collect())
    store = TableStore(spark, store_dir)
    assert store.read("Fact_orders_rejects").count() == mp.fact_orders_rejects.count()
