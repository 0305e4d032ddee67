"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martwright.operators.keys import materialize
from martwright.plans import analytics, cubes, reconciliation, reports, source_db, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.schemas import FACT_ORDERS
from martwright.sources.store import TableStore
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_and_cubes_run_without_python(spark):
    for df in (
        reports.sales_kpis(spark, PATH, years=[2018]),
        reports.top_categories_by_revenue(spark, PATH),
        cubes.orders_cube(spark, PATH),
        analytics.seller_scorecard(spark, PATH),
        analytics.customer_rfm_scores(spark, PATH),
        warehouse.fact_orders_full(spark, PATH),
    ):
        text = plan_of(df)
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_top_k_is_a_distributed_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan_of(reports.top_sellers_by_revenue(spark, PATH))


def test_incremental_filter_reaches_the_scan(spark):
    mp = Marketplace.of(spark, PATH)
    mark = dt.datetime(2018, 6, 1)
    headers = mp.raw("order_headers")
    candidates = headers.where(F.col("order_purchase_timestamp") > F.lit(mark)).select("order_id")
    text = plan_of(candidates)
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThan(order_purchase_timestamp" in text
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in text


def test_calendar_lookups_are_broadcast_once(spark):
    mp = Marketplace.of(spark, PATH)
    text = plan_of(mp.order_lines(mp.orders_imputed))
    assert text.count("BroadcastHashJoin") >= 5
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_of(reports.review_score_distribution(spark, PATH))
    assert "ReadSchema: struct<review_date_FK:int,review_score:smallint>" in text
    assert "review_comment_message" not in text


def test_rows_of_orders_are_shuffled_once_to_drop_repeats_and_group(spark):
    mp = Marketplace(spark, PATH)
    for table in (mp.items, mp.payments, mp.reviews):
        assert plan_of(table.groupBy("order_id").count()).count("Exchange hashpartitioning") == 1


def test_intermediate_tables_store_random_ids_in_less_room(spark):
    ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    [size] = materialize(ids.coalesce(1)).groupBy().agg(F.max("_metadata.file_size")).first()
    assert size < 20000 * 32 * 0.7


def test_rows_are_checked_for_quarantine_once(spark):
    kept, bad = source_db.quarantine(source_db.source_tables(Marketplace.of(spark, PATH)))
    for table in (kept["order_items"], kept["order_reviews"], bad):
        assert "Join" not in plan_of(table)


def test_items_are_not_shuffled_to_find_their_products(spark, monkeypatch):
    written = []
    monkeypatch.setattr(source_db, "materialize", lambda df, label: written.append(df) or materialize(df, label))
    items = [("o1", 1, "p1", "s1"), ("o1", 2, "lost", "s1"), ("o1", 3, None, "lost"), ("o1", 4, "p1", "lost"), ("lost", 1, "lost", "s1")]
    table = lambda rows, schema: materialize(spark.createDataFrame(rows, schema))
    tables = {
        "customers": table([("c1",)], "customer_id string"),
        "orders": table([("o1", "c1"), ("o2", "lost")], "order_id string, customer_id string"),
        "order_items": table(items, "order_id string, order_item_id int, product_id string, seller_id string").repartition("order_id").distinct(),
        "order_payments": table([("o2", 1)], "order_id string, payment_sequential int"),
        "order_reviews": table([("o1", "r1")], "order_id string, review_id string"),
        "products": table([("p1",)], "product_id string"),
        "sellers": table([("s1",)], "seller_id string"),
    }
    kept, bad = source_db.quarantine(tables)
    assert [tuple(r) for r in kept["order_items"].collect()] == [items[0]] and kept["order_reviews"].count() == 1
    expected = {("o2", "customer"), ("o1|2", "product"), ("o1|3", "product"), ("o1|4", "seller"), ("lost|1", "order"), ("o2|1", "order")}
    assert {(r.row_key, r.reason) for r in bad.collect()} == expected
    # Whole items meet only ids that lack a parent, never all products or sellers.
    [checked] = [df for df in written if "order_item_id" in df.columns]
    read = set(checked.inputFiles())
    assert not read & {*tables["products"].inputFiles(), *tables["sellers"].inputFiles()}


def test_key_checks_read_only_keys(spark):
    tables = source_db.source_tables(Marketplace.of(spark, PATH))
    written = {name: materialize(df) for name, df in tables.items()}
    assert not any("review_comment_message" in plan_of(check) for check in source_db.source_checks(written))


def test_items_travel_to_their_orders_with_keys_for_ids(spark):
    mp = Marketplace(spark, PATH)
    mp._hot = {"seller_id": [], "product_id": []}
    mp.dim_seller = spark.createDataFrame([("s1", 7)], "sellerID_BK string, sellerID_SK long")
    mp.dim_product = spark.createDataFrame([("p1", 8)], "productID_BK string, productID_SK long")
    rows = [("o", 1, "s1", "p1"), ("o", 1, "s1", "p1"), ("o", 2, "s1", "lost"), ("o", 2, "s1", "missing")]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, seller_id string, product_id string")
    found = mp.keyed_items(items).select("order_item_id", "seller_id", "product_id", "sellerID_FK", "productID_FK")
    expected = {(1, None, None, 7, 8), (2, None, "lost", 7, None), (2, None, "missing", 7, None)}
    assert found.count() == 3 and set(map(tuple, found.collect())) == expected


def test_the_order_fact_is_written_once_before_it_is_read(spark):
    mp = Marketplace(spark, PATH)
    scans = {plan_of(df).split("InMemoryFileIndex")[1].split("]")[0] for df in (mp.lines, mp.fact_orders, mp.fact_orders_rejects)}
    assert len(scans) == 1


def test_order_lines_carry_columns_of_their_order(spark):
    mp = Marketplace(spark, data_dir("sf0.001"))
    orders = mp.raw("order_headers").dropDuplicates(["order_id"])
    found = mp.order_lines(mp.orders_imputed_from(orders), carried=["extracted_at"])
    expected = orders.select(F.col("order_id").alias("orderID_BK"), "extracted_at")
    assert found.count() and found.join(expected, ["orderID_BK", "extracted_at"], "left_anti").isEmpty()


def test_reconciling_reads_only_purchase_months_of_orders(spark, monkeypatch, scratch):
    monkeypatch.setattr(Marketplace, "_shared", {})
    path = data_dir("sf0.001")
    rejects = spark.createDataFrame([], "orderID_BK string, order_item_BK smallint, reason string")
    TableStore(spark, scratch).publish({"Fact_orders": spark.createDataFrame([], FACT_ORDERS), "Fact_orders_rejects": rejects})
    found = reconciliation.reconcile_order_totals(spark, path, scratch)
    assert found.agg(F.sum("item_rows")).first()[0] == spark.read.parquet(f"{path}/order_items.parquet").distinct().count()
    assert "current_orders" not in vars(Marketplace.of(spark, path))
