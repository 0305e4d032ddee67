"""The demand forecast against later sales, and the reconciliation's refusal."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.plans import planning, reconciliation, warehouse
from martwright.plans.model import Marketplace
from martwright.sources.store import TableStore
from tests.conftest import data_dir

START = dt.date(2018, 7, 1)


def _by_category_and_week(mp: Marketplace, start: dt.date) -> dict:
    rows = planning.weekly_sales(mp, start).collect()
    return {(r.product_category_name, r.weeks_ago): r["items"] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_quarter(spark, folder):
    path = data_dir(folder)
    mp = Marketplace.of(spark, path)
    before = _by_category_and_week(mp, START)
    later = _by_category_and_week(mp, START + dt.timedelta(weeks=13))
    rows = planning.category_demand_forecast(spark, path).collect()
    categories = {c for c, _ in before}
    assert len(rows) == 13 * len(categories) and {r.product_category_name for r in rows} == categories
    error = plain = sold = expected = 0.0
    for r in rows:
        actual = later.get((r.product_category_name, 12 - (r.week_start - START).days // 7), 0)
        mean = sum(before.get((r.product_category_name, w), 0) for w in range(13)) / 13
        assert r.expected_items >= 0
        error, plain = error + abs(r.expected_items - actual), plain + abs(mean - actual)
        sold, expected = sold + actual, expected + r.expected_items
    if sum(before.values()) >= 10_000:
        assert error <= plain and abs(expected / sold - 1) <= 0.1
    else:
        assert error <= 1.2 * plain


def test_forecast_needs_a_sunday_and_survives_no_history(spark):
    with pytest.raises(ValueError):
        planning.category_demand_forecast(spark, data_dir("sf0.001"), dt.date(2018, 7, 2))
    assert planning.category_demand_forecast(spark, data_dir("sf0.001"), dt.date(2010, 7, 4)).count() == 0


def test_reconciliation_refuses_a_fact_with_other_money(spark, scratch):
    path = data_dir("sf0.001")
    warehouse.warehouse_load_run(spark, path, scratch)
    found = reconciliation.reconcile_order_totals(spark, path, scratch)
    assert found.where("outcome = 'not_loaded'").count() == 0
    store = TableStore(spark, scratch)
    fact = store.read("Fact_orders")
    one = fact.agg(F.min("order_item_SK")).first()[0]
    store.publish({"Fact_orders": fact.withColumn("price", F.when(F.col("order_item_SK") == one, F.col("price") + 1).otherwise(F.col("price")))})
    with pytest.raises(ValueError, match="order fact holds"):
        reconciliation.reconcile_order_totals(spark, path, scratch)
