"""Stored analyses equal those over the extracts and read one published run."""

from __future__ import annotations

from martwright.plans import analysis_tables, warehouse
from martwright.plans.model import PublishedWarehouse
from martwright.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

PATH = data_dir("sf0.001")


def test_all_analyses_come_from_one_published_run(spark, tmp_path):
    folder, target = str(tmp_path / "warehouse"), str(tmp_path / "analyses")
    warehouse.warehouse_load_run(spark, PATH, folder)
    before = TableStore(spark, folder).manifest()
    # No extracts are there to read.
    result = analysis_tables.refresh_analysis_tables(spark, str(tmp_path / "none"), folder, target)
    found = {r.analysis: (r.row_count, r.total) for r in result.collect()}
    assert TableStore(spark, folder).manifest() == before
    store, rows = TableStore(spark, target), TableStore(spark, folder).read("Fact_orders").count()
    assert len(found) == 10 and len(set(store.committed_runs())) == 1
    for job, measure in analysis_tables.ANALYSES.items():
        stored = store.read(job.__name__)
        assert_same_rows(rows_of(stored), rows_of(job(spark, PATH)))
        assert found[job.__name__][0] == stored.count() and (measure != "item_rows" or found[job.__name__][1] == rows)


def test_an_open_warehouse_does_not_see_later_runs(spark, scratch):
    store = TableStore(spark, scratch)
    table = lambda value: spark.createDataFrame([(value,)], "v int")
    store.publish({"Dim_seller": table(1), "Dim_product": table(1)})
    opened = PublishedWarehouse(spark, scratch)
    store.publish({"Dim_seller": table(2), "Dim_product": table(2)})
    assert [opened.dim_seller.first().v, opened.dim_product.first().v] == [1, 1]
