"""Approximate and sampled queries stay within their stated error bounds,
checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from martwright.operators import sketches
from martwright.plans import analytics
from martwright.plans.model import Marketplace
from martwright.plans.star import delivery_measures
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_persons_within_five_percent(spark, folder):
    path = data_dir(folder)
    mp = Marketplace.of(spark, path)
    exact = {
        r["m"]: (r["p"], r["n"])
        for r in analytics.person_orders(mp)
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("customer_unique_id").alias("p"), F.count("*").alias("n"))
        .collect()
    }
    got = {r["purchase_month"]: r for r in analytics.approx_distinct_customers_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for month, (persons, orders) in exact.items():
        assert abs(got[month]["approx_persons"] - persons) <= 0.05 * persons
        assert got[month]["orders"] == orders


def test_delivery_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    mp = Marketplace.of(spark, path)
    dim = mp.customer_history.select(F.col("customerID_SK").alias("customerID_FK"), "customer_state")
    days = (
        delivery_measures(mp.fact_orders).where("_known").join(dim, "customerID_FK")
        .groupBy("customer_state").agg(F.collect_list("_days").alias("d")).collect()
    )
    exact = {r["customer_state"]: sorted(r["d"]) for r in days}
    got = {r["customer_state"]: r for r in analytics.approx_delivery_days_quantiles(spark, path).collect()}
    assert set(got) == set(exact)
    for state, values in exact.items():
        n = len(values)
        assert got[state]["known_rows"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[state][col]]
            assert any(abs(r - target) <= slack for r in ranks), (state, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_products_bounds(spark, folder):
    path = data_dir(folder)
    items = spark.read.parquet(f"{path}/order_items.parquet").distinct()
    n = items.count()
    exact = {r["product_id"]: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["est_items"] for r in analytics.approx_top_products(spark, path).collect()}
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
        if count < 0.005 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - exact[product]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample_sizes_and_reproducibility(spark, folder):
    path = data_dir(folder)
    reviews = spark.read.parquet(f"{path}/order_reviews.parquet").distinct()
    sizes = {r["review_score"]: r["count"] for r in reviews.groupBy("review_score").count().collect()}
    sample = analytics.stratified_review_sample(spark, path)
    rows = sample.collect()
    assert len(rows) == len(set(rows))
    drawn = {}
    for r in rows:
        drawn[r["review_score"]] = drawn.get(r["review_score"], 0) + 1
    for score, n in sizes.items():
        assert abs(drawn.get(score, 0) - 0.1 * n) <= 3 * math.sqrt(0.1 * n) + 1
    assert sorted(analytics.stratified_review_sample(spark, path).collect()) == sorted(rows)
    assert sample.subtract(reviews).count() == 0


def test_frequent_items_are_counted_without_python(spark):
    found = sketches.frequent_items(spark.range(100_000).selectExpr("if(id % 10 = 0, 'often', string(id)) AS item"), "item", 0.01, 0.001)
    assert "Pandas" not in found._jdf.queryExecution().toString()
    [row] = found.collect()
    assert row["item"] == "often" and abs(row["est_items"] - 10_000) <= 100 and row["total_rows"] == 100_000
