"""Jobs that share a store keep each other's keys, progress and history."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans import source_db, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.extracts import SchemaMismatch, read_extract
from martwright.sources.schemas import RAW_EXTRACTS
from martwright.sources.store import TableStore
from martwright.streaming import jobs
from tests.conftest import data_dir

PATH = data_dir("sf0.001")


@pytest.fixture(scope="module")
def next_day(spark, tmp_path_factory) -> str:
    """The extracts a day later: an order of a new product from a new seller,
    made up for the test, with ids that sort before all others."""
    folder = str(tmp_path_factory.mktemp("next-day"))
    tables = {name: spark.read.parquet(f"{PATH}/{name}.parquet") for name in RAW_EXTRACTS}
    first = "0" * 32
    late = F.lit(dt.datetime(2018, 12, 1)).cast("timestamp_ntz")
    order = tables["order_items"].select("order_id").join(tables["order_payments"].select("order_id"), "order_id")
    known = order.join(tables["order_headers"].where("order_status = 'delivered'"), "order_id").select("order_id").first()[0]
    changed = {
        "products": {"product_id": F.lit(first)},
        "sellers": {"seller_id": F.lit(first)},
        "order_items": {"order_id": F.lit(first), "product_id": F.lit(first), "seller_id": F.lit(first)},
        "order_payments": {"order_id": F.lit(first)},
        "order_headers": {"order_id": F.lit(first), "order_purchase_timestamp": late, "extracted_at": late},
    }
    for name, df in tables.items():
        if name in changed:
            rows = df.where(F.col("order_id") == known) if "order_id" in df.columns else df
            df = df.unionByName(rows.limit(1).withColumns(changed[name]))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _members(store: TableStore) -> dict:
    """The business keys that each stored fact row refers to."""
    fact = store.read("Fact_orders")
    for name, key in (("product", "productID"), ("seller", "sellerID")):
        fact = fact.join(store.read(f"Dim_{name}").select(F.col(f"{key}_SK").alias(f"{key}_FK"), f"{key}_BK"), f"{key}_FK")
    pay = store.read("Dim_order_payments").select(F.col("paymentID_SK").alias("paymentID_FK"), F.col("orderID_BK").alias("paid"))
    rows = fact.join(pay, "paymentID_FK").select("orderID_BK", "order_item_BK", "productID_BK", "sellerID_BK", "paid", "order_item_SK")
    return {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()}


def test_stored_facts_keep_their_members_when_new_ones_arrive(spark, next_day, scratch):
    store = TableStore(spark, scratch)
    warehouse.load_order_fact(store, Marketplace.of(spark, PATH), read_extract(spark, PATH, "order_headers"))
    before = _members(store)
    last = store.read("Dim_product").agg(F.max("productID_SK")).first()[0]
    assert warehouse.load_order_fact(store, Marketplace(spark, next_day), read_extract(spark, next_day, "order_headers"))
    after = _members(store)
    first = "0" * 32
    added = {k: v for k, v in after.items() if k not in before}
    assert {k: after[k] for k in before} == before and all(v[3] > max(b[3] for b in before.values()) for v in added.values())
    assert [v[:3] for v in added.values()] == [(first, first, first)]
    new = store.read("Dim_product").where(F.col("productID_BK") == first).first()
    assert new["productID_SK"] == last + 1


def test_jobs_on_one_store_keep_progress_and_history(spark, scratch):
    warehouse.warehouse_load_run(spark, PATH, store_dir=scratch)
    store = TableStore(spark, scratch)
    state, history = store.state(), sorted(store.read("Dim_customer").collect())
    assert {"watermark", "fingerprint", "max_order_item_SK", "customer_extract"} <= set(state)
    for job in (warehouse.load_watermark, warehouse.dim_product, source_db.current_orders, warehouse.customer_history_scd2, warehouse.fact_reviews_full):
        job(spark, PATH, store_dir=scratch)
        assert store.state() == state, job.__name__
    assert sorted(store.read("Dim_customer").collect()) == history


def test_streams_share_a_store(spark, scratch):
    alone = [job(spark, PATH).collect() for job in (jobs.stream_daily_status_counts, jobs.stream_late_delivery_alerts, jobs.stream_current_orders)]
    shared = [
        job(spark, PATH, store_dir=scratch).collect()
        for job in (jobs.stream_daily_status_counts, jobs.stream_late_delivery_alerts, jobs.stream_current_orders)
    ]
    assert [sorted(rows) for rows in shared] == [sorted(rows) for rows in alone] and all(shared)


@pytest.mark.parametrize("change", ["missing", "type"])
@pytest.mark.parametrize("first", [True, False])
def test_every_file_of_an_extract_must_match(spark, tmp_path, change, first):
    sellers = spark.read.parquet(f"{PATH}/sellers.parquet")
    other = sellers.drop("seller_state") if change == "missing" else sellers.withColumn("seller_zip_code_prefix", F.lit("1"))
    for n, df in enumerate((other, sellers) if first else (sellers, other)):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/part{n}")
    target = tmp_path / "sellers.parquet"
    target.mkdir()
    for n in (0, 1):
        (source,) = (tmp_path / f"part{n}").glob("*.parquet")
        source.rename(target / f"part-{n}.parquet")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, str(tmp_path), "sellers")


def test_calendar_covers_configured_ranges(spark):
    days = warehouse.dim_date_range(spark, PATH, dt.date(2023, 12, 31), dt.date(2026, 1, 2))
    assert days.count() == 733 + 1
    thanksgiving = days.where("Holiday_name_en = 'Thanksgiving Day'").orderBy("Date").select("Date").collect()
    assert [r[0] for r in thanksgiving] == [dt.date(2024, 11, 28), dt.date(2025, 11, 27)]


def test_later_loads_use_the_calendar_of_the_store(spark, tmp_path):
    folder, calendar = tmp_path / "data", (dt.date(2015, 1, 1), dt.date(2040, 1, 1))
    folder.mkdir()
    for file in Path(PATH).iterdir():
        if file.name != "order_headers.parquet":
            (folder / file.name).symlink_to(file)
    headers = spark.read.parquet(f"{PATH}/order_headers.parquet")
    times = [c for c, kind in headers.dtypes if kind.startswith("timestamp") and c != "extracted_at"]
    headers.withColumns({c: F.col(c) + F.expr("INTERVAL 10 YEARS") for c in times}).write.parquet(f"{folder}/order_headers.parquet")
    data, store = str(folder), str(tmp_path / "store")
    assert warehouse.fact_orders_incremental(spark, data, store_dir=store, calendar=calendar).count() > 0
    loaded = TableStore(spark, store)
    assert loaded.read("Fact_orders").agg(F.max("purchase_date_FK")).first()[0] > 20250000
    assert warehouse.load_watermark(spark, data, store).first()["fact_rows"] > 0
    assert warehouse.fact_orders_all_payments(spark, data, calendar).count() > 0
    # An increment that names no range takes over the one of the first load.
    second = TableStore(spark, str(tmp_path / "second"))
    mp = Marketplace.of(spark, data)
    orders = mp.raw("order_headers")
    warehouse.load_order_fact(second, mp, orders.where("extracted_at <= '2018-07-01'"), calendar)
    before = second.read("Fact_orders").count()
    warehouse.load_order_fact(second, mp, orders)
    assert second.read("Fact_orders").count() > before > 0
    assert jobs.stream_order_fact(spark, data, calendar=calendar).count() > 0
