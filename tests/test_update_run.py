"""A later warehouse run against a full load of the same extracts."""

from __future__ import annotations

import pytest

from martwright.operators.changes import row_changes
from martwright.plans import cubes, update_run, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.schemas import FACT_REVIEWS
from martwright.sources.store import PublishRefused, TableStore
from tests.conftest import data_dir


def test_row_changes_match_missing_keys_and_values(spark):
    before = spark.createDataFrame([(1, None, "a", 1), (1, 2, None, 1), (3, 3, "c", 1), (4, 4, "d", 1)], "k int, l int, v string, n int")
    after = spark.createDataFrame([(1, None, "b", 1), (1, 2, None, 1), (4, 4, "d", 2), (5, None, None, 1)], "k int, l int, v string, n int")
    found = {(r.k, r.l): (r.action, r.old and r.old.v, r.new and r.new.v) for r in row_changes(before, after, ["k", "l"], ignore=["n"]).collect()}
    assert found == {(1, None): ("update", "a", "b"), (3, 3): ("delete", "c", None), (5, None): ("insert", None, None)}


def test_facts_are_read_once_to_compare_them(spark):
    fact, read = update_run.REVIEWS, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def reviews(*rows):
        named = [dict(zip(("reviewID_SK", "reviewID_BK", "orderID_BK", "customerID_FK", "review_score"), row)) for row in rows]
        filled = [tuple(row.get(c, 1) for c in fact.columns) for row in named]
        return spark.createDataFrame(filled, FACT_REVIEWS).mapInArrow(counted, FACT_REVIEWS)

    before = reviews((1, "same", "o", 1, 5), (2, "version", "o", 1, 5), (3, "other", "o", 1, 5), (4, "score", "o", 1, 5), (5, "gone", "o", 1, 5))
    after = reviews((9, "same", "o", 1, 5), (2, "version", "o", 2, 5), (3, "other", "o", 3, 5), (4, "score", "o", 2, 4), (6, "new", "o", 1, 5))
    customers = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "customerID_SK long, customerID_BK string")
    found = {r.reviewID_BK: r.action for r in update_run._fact_changes(fact, before, after, customers).collect()}
    assert found == {"other": "update", "score": "update", "gone": "delete", "new": "insert"}
    assert read.value == 10


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_an_updated_warehouse_equals_a_full_load(spark, scratch, data):
    path = data_dir(data)
    counts = {r.table_name: r for r in update_run.warehouse_update_run(spark, path, store_dir=scratch).collect()}
    assert set(counts) == {"Dim_customer", "Fact_orders", "Fact_orders_rejects", "Fact_reviews", "Orders_cube", "Reviews_cube"}
    assert all(r.rows_before + r.inserted - r.deleted == r.rows_after for r in counts.values())
    assert counts["Dim_customer"].inserted and counts["Fact_orders"].inserted and counts["Fact_reviews"].inserted

    mp, store = Marketplace.of(spark, path), TableStore(spark, scratch)
    unlike = lambda table, full, keys, ignore=(): row_changes(store.read(table).select(full.columns), full, keys, ignore).count()
    assert unlike("Dim_customer", mp.customer_history, ["customerID_BK", "start_date"]) == 0
    assert unlike("Fact_orders_rejects", mp.fact_orders_rejects, update_run.ITEM) == 0
    for fact, full in ((update_run.ORDERS, mp.fact_orders), (update_run.REVIEWS, mp.fact_reviews)):
        assert update_run._fact_changes(fact, store.read(fact.table), full, mp.customer_history).count() == 0
        stored = store.read(fact.table)
        assert stored.select(fact.surrogate).distinct().count() == stored.count() == full.count()
    assert unlike("Orders_cube", cubes.orders_cube(spark, path, scratch), ["level", *cubes.ORDER_ATTRIBUTES]) == 0
    assert unlike("Reviews_cube", cubes.reviews_cube(spark, path, scratch), ["level", *cubes.REVIEW_ATTRIBUTES]) == 0
    assert store.read("Watermark").first().asDict() == warehouse.watermark_of(mp.lines).first().asDict()

    run = store.next_run_id()
    again = update_run.warehouse_update_run(spark, path, store_dir=scratch).collect()
    assert store.next_run_id() == run and all(r.inserted == r.updated == r.deleted == 0 for r in again)


def test_a_stopped_update_changes_nothing(spark, scratch, monkeypatch):
    path, update = data_dir("sf0.001"), update_run.update_warehouse
    monkeypatch.setattr(update_run, "update_warehouse", lambda store, data: None)
    update_run.warehouse_update_run(spark, path, store_dir=scratch)
    store = TableStore(spark, scratch)
    runs, state, rows = store.committed_runs(), store.state(), store.read("Fact_orders").count()
    with monkeypatch.context() as broken:
        rule = spark.createDataFrame([("made up", 1)], "name string, orphans long")
        broken.setattr(warehouse, "orphans", lambda relations: rule)
        with pytest.raises(PublishRefused):
            update(store, path)
    assert (store.committed_runs(), store.state(), store.read("Fact_orders").count()) == (runs, state, rows)
    assert update(store, path) is not None
    assert store.read("Fact_orders").count() == Marketplace.of(spark, path).fact_orders.count()
