"""Incremental review loads and the column rules that gate a publish."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright.plans import warehouse
from martwright.plans.column_rules import column_violations
from martwright.plans.model import Marketplace
from martwright.sources.store import TableStore
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


def _values(fact) -> list[tuple]:
    return sorted(tuple(r) for r in fact.select("reviewID_BK", "orderID_BK", F.coalesce("customerID_FK", F.lit(-1)), "review_date_FK", "review_time_FK", "review_score").collect())


def test_both_review_loads_equal_a_full_one(spark, scratch):
    mp, store = Marketplace.of(spark, PATH), TableStore(spark, scratch)
    added = warehouse.fact_reviews_incremental(spark, PATH, store_dir=scratch)
    fact = store.read("Fact_reviews")
    assert _values(fact) == _values(mp.fact_reviews)
    old, new = fact.count() - added.count(), [tuple(r) for r in added.orderBy("reviewID_SK").select("reviewID_SK", "reviewID_BK", "orderID_BK").collect()]
    assert old > 0 and [r[0] for r in new] == list(range(old + 1, old + 1 + len(new))) and [r[1:] for r in new] == sorted(r[1:] for r in new)
    state = store.state()
    assert "watermark" not in state
    assert warehouse.load_review_fact(store, mp, mp.raw("order_reviews")) is None and store.state() == state


def test_column_rules_count_what_breaks_them(spark):
    found = warehouse.check_warehouse_columns(spark, PATH).collect()
    assert len(found) == len({(r.table_name, r.column_name, r.rule) for r in found}) == 84
    assert not any(r.violations for r in found)
    # Made up for the test: a missing key, a long text and a large number.
    payments = Marketplace.of(spark, PATH).dim_order_payments.limit(2)
    broken = payments.withColumns({"paymentID_SK": F.lit(None).cast("long"), "payment_type": F.repeat(F.lit("é"), F.lit(51)), "payment_sequential": F.lit(256).cast("short")})
    rows = column_violations({"Dim_order_payments": broken}).where("violations > 0").collect()
    assert {(r.column_name, r.rule, r.violations) for r in rows} == {
        ("paymentID_SK", "not_null", 2), ("payment_type", "max_length", 2), ("payment_sequential", "range_0_255", 2)
    }
