"""Corrections of the stored order fact against a full load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.plans import catch_up, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.store import PublishRefused, TableStore
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


def _rows(fact) -> dict:
    return {(r.orderID_BK, r.order_item_BK): (r.order_item_SK, tuple(r[c] for c in catch_up.VALUES)) for r in fact.collect()}


def test_missed_orders_get_the_rows_of_a_full_load(spark, scratch):
    mp, store = Marketplace.of(spark, PATH), TableStore(spark, scratch)
    headers = mp.raw("order_headers")
    warehouse.load_order_fact(store, mp, warehouse.first_run_headers(mp, warehouse.FIRST_RUN_EXTRACTED_UNTIL))
    warehouse.load_order_fact(store, mp, headers)
    before, state = _rows(store.read("Fact_orders")), store.state()
    missed = {r.order_id for r in warehouse.incremental_missed_orders(spark, PATH).collect()}
    found = catch_up.missed_orders(mp, headers, state["covered"])
    assert {r.order_id for r in found.collect()} == missed != set()

    run = catch_up.catch_up_orders(store, PATH)
    after = _rows(store.read("Fact_orders"))
    full = {key: values for key, (_, values) in _rows(mp.fact_orders).items()}
    assert {k: v for k, (_, v) in after.items() if k[0] in missed} == {k: v for k, v in full.items() if k[0] in missed}
    assert {k: v for k, v in after.items() if k[0] not in missed} == {k: v for k, v in before.items() if k[0] not in missed}
    assert store.state()["watermark"] == state["watermark"]

    changes = {(r.orderID_BK, r.order_item_BK): r for r in spark.read.parquet(store.data_path("Fact_orders_changes", run)).collect()}
    expected = {}
    for key in before.keys() | after.keys():
        if key not in before:
            expected[key] = "insert"
        elif key not in after:
            expected[key] = "delete"
        elif before[key][1] != after[key][1]:
            expected[key] = "update"
    assert {key: r.action for key, r in changes.items()} == expected
    assert {"insert", "update"} <= set(expected.values())
    assert all(changes[k].order_item_SK == before[k][0] for k, action in expected.items() if action != "insert")
    new = [changes[k].order_item_SK for k in sorted(k for k, action in expected.items() if action == "insert")]
    start = max(sk for sk, _ in before.values()) + 1
    assert new == list(range(start, start + len(new)))

    # Nothing is left to correct, and months without a change kept their files.
    assert catch_up.catch_up_orders(store, PATH) is None
    months = {values[catch_up.VALUES.index("purchase_date_FK")] // 100 for key, (_, values) in {**before, **after}.items() if key in expected}
    for row in store.read("Fact_orders").select(F.input_file_name().alias("f"), "purchase_date_FK").distinct().collect():
        assert (f"/run={run}/" in row.f) == (row.purchase_date_FK // 100 in months)


def test_orders_may_vanish_or_change_month(spark):
    columns = "order_item_SK long, orderID_BK string, order_item_BK int, " + ", ".join(f"{c} int" for c in catch_up.VALUES)
    row = lambda key, order, date: (key, order, 1, *(date if c == "purchase_date_FK" else None for c in catch_up.VALUES))
    stored = spark.createDataFrame([row(1, "same", 20180101), row(2, "moved", 20180101), row(3, "gone", 20180101)], columns)
    rebuilt = spark.createDataFrame([row(None, "same", 20180101), row(None, "moved", 20180201), row(None, "new", None)], columns)
    found = {r.orderID_BK: (r.action, r.order_item_SK, r.purchase_date_FK, r.stored_date) for r in catch_up.differences(stored, rebuilt).collect()}
    assert found == {"moved": ("update", 2, 20180201, 20180101), "gone": ("delete", 3, 20180101, 20180101), "new": ("insert", None, None, None)}


def test_patches_replace_only_their_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    table = lambda rows: spark.createDataFrame(rows, "value int, part int")
    by = {"t": ["part"]}
    store.publish({"t": table([(1, 1), (2, 2), (3, None)])}, partition_by=by)
    store.publish({"t": table([(4, 2)])}, mode="append", partition_by=by)
    patch = lambda rows, parts: store.publish_checked(
        {"t": table(rows)}, lambda written: [], mode="patch", partition_by=by, partitions={"t": [{"part": p} for p in parts]}
    )
    patch([(5, 2)], [2, None])
    assert sorted(r.value for r in store.read("t").collect()) == [1, 5]
    patch([], [2])
    store.publish({"t": table([(6, 2)])}, mode="append", partition_by=by)
    assert sorted(r.value for r in store.read("t").collect()) == [1, 6]


def test_facts_keep_to_the_stored_calendar(spark, scratch):
    """A store first loaded with a short calendar, then with the usual jobs."""
    path = data_dir("sf0.001")
    short = (dt.date(2015, 1, 1), dt.date(2018, 1, 1))
    store = TableStore(spark, scratch)

    def days_missing() -> int:
        known = {name: store.read(name) for name in ("Dim_Date", "Dim_Time", "Dim_customer", "Dim_seller", "Dim_product", "Dim_order_payments")}
        return warehouse.orphans(warehouse.order_relations(store.read("Fact_orders"), known)).agg(F.sum("orphans")).first()[0]

    rows = warehouse.fact_orders_full(spark, path, scratch, short).count()
    assert rows == warehouse.fact_orders_full(spark, path, scratch).count() and days_missing() == 0
    with pytest.raises(PublishRefused):
        warehouse.dim_date_range(spark, path, dt.date(2017, 6, 1), dt.date(2020, 1, 1), scratch)
    warehouse.dim_date_range(spark, path, store_dir=scratch)
    assert rows < warehouse.fact_orders_full(spark, path, scratch).count() and days_missing() == 0
