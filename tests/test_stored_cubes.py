"""Cubes that grow with each load equal a rebuild over the whole fact."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright.plans import catch_up, cubes, stored_cubes, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


def test_loads_and_corrections_carry_the_stored_cubes_on(spark, scratch):
    mp, store = Marketplace.of(spark, PATH), TableStore(spark, scratch)
    warehouse.load_order_fact(store, mp, warehouse.first_run_headers(mp, warehouse.FIRST_RUN_EXTRACTED_UNTIL))
    assert stored_cubes.update_order_cubes(store) == 1
    warehouse.load_order_fact(store, mp, mp.raw("order_headers"))
    catch_up.catch_up_orders(store, PATH)
    assert stored_cubes.update_order_cubes(store) == 2 and stored_cubes.update_order_cubes(store) == 0
    assert_same_rows(rows_of(stored_cubes.stored_orders_cube(store)), rows_of(cubes.orders_cube(spark, PATH, scratch)))

    fact = store.read("Fact_orders")
    customers = store.read("Dim_customer").select(F.col("customerID_SK").alias("customerID_FK"), "customerID_BK")
    counts = [F.count("*").alias("item_rows"), *[F.count_distinct(c).alias(n) for n, c in [("orders", "orderID_BK"), ("customers", "customerID_BK"), ("sellers", "sellerID_FK"), ("products", "productID_FK")]]]
    for years, months in ((None, None), ([2017, 2018], None), ([2017], [3, 11])):
        rows = fact if years is None else fact.where(F.col("fact_year").isin(years))
        rows = rows if months is None else rows.where(F.col("fact_month").isin(months))
        expected = rows.join(customers, "customerID_FK").agg(*counts).first().asDict()
        found = stored_cubes.distinct_counts(store, years, months)
        (whole,) = found.where(" AND ".join(f"{c} IS NULL" for c in stored_cubes.SLICE)).select(*expected).collect()
        assert whole.asDict() == expected


def test_dimensions_meet_each_load_once(spark, scratch, monkeypatch):
    warehouse.fact_orders_full(spark, data_dir("sf0.001"), scratch)
    stars = []
    monkeypatch.setattr(stored_cubes, "order_star", lambda *args, **more: stars.append(1) or cubes.order_star(*args, **more))
    assert stored_cubes.update_order_cubes(TableStore(spark, scratch)) == 1 and len(stars) == 1
