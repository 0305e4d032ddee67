"""Generic operators on small hand-built inputs, including odd rows (NULL
keys, exact repeats, ties), checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from martwright.functions.text import city_normal_form
from martwright.operators.cleaning import backfill_parents, latest_per_key
from martwright.operators.cube import grouping_sets_cube
from martwright.operators.integrity import check_foreign_key, check_primary_key
from martwright.operators.keys import assign_surrogate_keys, extend_surrogate_keys, rank_below, with_positions
from martwright.operators.ranking import top_k, top_k_per_group
from martwright.operators.scd2 import HistorySpec, apply_history, classify_changes, rollback_history
from martwright.operators.sketches import bernoulli_sample, frequent_items
from martwright.plans.model import impute_order_dates


def test_surrogate_keys_are_dense_and_ordered(spark):
    rng = random.Random(5)
    keys = [f"{rng.getrandbits(64):016x}" for _ in range(3000)]
    df = spark.createDataFrame([(k, i % 7) for i, k in enumerate(keys)], "k string, v int").repartition(13)
    keyed = assign_surrogate_keys(df, ["k"], "sk", start=101, num_partitions=11).collect()
    got = {r["k"]: r["sk"] for r in keyed}
    assert sorted(got.values()) == list(range(101, 101 + len(keys)))
    assert [got[k] for k in sorted(keys)] == list(range(101, 101 + len(keys)))


def test_surrogate_keys_on_composite_order_and_empty_input(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("a", 1), ("c", 0)], "o string, i int")
    keyed = assign_surrogate_keys(df, ["o", "i"], "sk").orderBy("sk").collect()
    assert [(r["o"], r["i"], r["sk"]) for r in keyed] == [("a", 1, 1), ("a", 2, 2), ("b", 2, 3), ("c", 0, 4)]
    assert assign_surrogate_keys(df.limit(0), ["o"], "sk").count() == 0


def test_rank_below_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 40) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["r"] for r in rank_below(df, "v", "r", num_partitions=5).collect()}
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(1 for w in values if w < v)


def test_primary_key_check_reports_repeats_conflicts_and_null_parts(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("b", 1, "x"), ("b", 1, "y"), (None, 1, "z"), ("c", 1, "x")],
        "k string, n int, v string",
    )
    rows = {r["key_value"]: (r["rows"], r["distinct_rows"]) for r in check_primary_key(df, ["k", "n"], "t").collect()}
    assert rows == {"a|1": (2, 1), "b|1": (2, 2), "|1": (1, 1)}


def test_foreign_key_check_lets_null_children_pass(spark):
    parent = spark.createDataFrame([("p1",), ("p2",)], "id string")
    child = spark.createDataFrame([("p1",), ("p3",), ("p3",), (None,), ("P1",)], "pid string")
    rows = {r["child_value"]: r["child_rows"] for r in check_foreign_key(child, "pid", parent, "id", "rel").collect()}
    assert rows == {"p3": 2, "P1": 1}


def test_latest_per_key_ignores_arrival_order(spark):
    rows = [("o1", "shipped", 1), ("o1", "delivered", 3), ("o1", "canceled", 2), ("o2", "created", 5), ("o2", "created", 5)]
    df = spark.createDataFrame(rows, "order_id string, status string, at int")
    for frame in (df, df.orderBy(F.desc("at")), df.repartition(3)):
        got = {r["order_id"]: r["status"] for r in latest_per_key(frame, ["order_id"], "at").collect()}
        assert got == {"o1": "delivered", "o2": "created"}


def test_backfill_adds_one_placeholder_per_missing_key(spark):
    parent = spark.createDataFrame([(1, "city")], "zip int, city string")
    sellers = spark.createDataFrame([(1,), (7,), (None,)], "zip int")
    customers = spark.createDataFrame([(7,), (8,), (8,), (None,)], "zip int")
    step = backfill_parents(parent, "zip", sellers, "zip", {"city": "unknown"})
    done = backfill_parents(step, "zip", customers, "zip", {"city": "unknown"})
    assert sorted((r["zip"], r["city"]) for r in done.collect()) == [(1, "city"), (7, "unknown"), (8, "unknown")]


def test_imputation_keeps_real_dates_and_fills_by_status(spark):
    ts = dt.datetime(2018, 1, 1, 10, 0, 0)
    est = dt.datetime(2018, 1, 20)
    rows = [
        ("canceled_with_dates", "canceled", ts, ts, ts, ts, est),
        ("canceled_empty", "canceled", ts, None, None, None, est),
        ("delivered_empty", "delivered", ts, None, None, None, est),
        ("shipped_empty", "shipped", ts, None, None, None, est),
    ]
    schema = (
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,"
        " order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,"
        " order_estimated_delivery_date timestamp_ntz"
    )
    out = {r["order_id"]: r for r in impute_order_dates(spark.createDataFrame(rows, schema)).collect()}
    sentinel = dt.datetime(1900, 1, 1)
    assert out["canceled_with_dates"]["order_delivered_customer_date"] == ts
    assert (out["canceled_empty"]["order_approved_at"], out["canceled_empty"]["order_delivered_carrier_date"],
            out["canceled_empty"]["order_delivered_customer_date"]) == (sentinel, sentinel, sentinel)
    assert (out["delivered_empty"]["order_approved_at"], out["delivered_empty"]["order_delivered_carrier_date"],
            out["delivered_empty"]["order_delivered_customer_date"]) == (ts, ts, est)
    assert out["shipped_empty"]["order_approved_at"] == sentinel


SPEC = HistorySpec(surrogate_key="sk", business_key="bk", tracked=("city",))
DIM_SCHEMA = "sk long, bk string, city string, start_date timestamp_ntz, end_date timestamp_ntz, is_current int"
T0, T1, T2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)


def _dim(spark):
    return spark.createDataFrame([(1, "a", None, T0, None, 1), (2, "b", "x", T0, None, 1)], DIM_SCHEMA)


def _updates(spark, rows):
    return spark.createDataFrame(rows, "bk string, city string, extracted_at timestamp_ntz")


def test_history_from_null_to_value_then_same_snapshot(spark):
    dim = _dim(spark)
    first = apply_history(dim, _updates(spark, [("a", "y", T1), ("b", "x", T1), ("b", "x", T1)]), SPEC, "extracted_at")
    rows = sorted((r["sk"], r["bk"], r["city"], r["end_date"], r["is_current"]) for r in first.collect())
    assert rows == [(1, "a", None, T1, 0), (2, "b", "x", None, 1), (3, "a", "y", None, 1)]
    again = apply_history(first, _updates(spark, [("a", "y", T1), ("b", "x", T1)]), SPEC, "extracted_at")
    assert sorted(again.collect()) == sorted(first.collect())


def test_history_in_one_pass_equals_batch_by_batch(spark):
    dim = _dim(spark)
    updates = [("a", "y", T1), ("c", "q", T1), ("b", "z", T2), ("a", "y", T2), ("c", "r", T2), ("d", None, T2)]
    together = apply_history(dim, _updates(spark, updates), SPEC, "extracted_at")
    step = apply_history(dim, _updates(spark, [u for u in updates if u[2] == T1]), SPEC, "extracted_at")
    step = apply_history(step, _updates(spark, [u for u in updates if u[2] == T2]), SPEC, "extracted_at")
    assert sorted(together.collect()) == sorted(step.collect())
    current = [r["bk"] for r in together.where("is_current = 1").collect()]
    assert sorted(current) == ["a", "b", "c", "d"]
    labels = {(r["bk"], r["extracted_at"]): r["change_type"] for r in classify_changes(dim, _updates(spark, updates), SPEC, "extracted_at").collect()}
    assert labels == {("a", T1): "changed", ("c", T1): "new", ("b", T2): "changed", ("a", T2): "unchanged",
                      ("c", T2): "changed", ("d", T2): "new"}
    rolled = rollback_history(together, SPEC, T2)
    assert sorted(rolled.collect()) == sorted(
        apply_history(dim, _updates(spark, [u for u in updates if u[2] == T1]), SPEC, "extracted_at").collect()
    )


def test_cube_keeps_null_member_apart_from_subtotal(spark):
    df = spark.createDataFrame([("s1", None, 1), ("s1", "c1", 2), (None, "c2", 4)], "state string, city string, n int")
    out = grouping_sets_cube(df, {"all": [], "state": ["state"], "city": ["state", "city"]}, ["state", "city"],
                             [F.sum("n").alias("n")]).collect()
    got = sorted((r["level"], r["state"] or "", r["city"] or "", r["n"]) for r in out)
    assert got == [("all", "", "", 7), ("city", "", "c2", 4), ("city", "s1", "", 1), ("city", "s1", "c1", 2),
                   ("state", "", "", 4), ("state", "s1", "", 3)]


def test_top_k_breaks_ties_by_label(spark):
    df = spark.createDataFrame([(f"c{i:02d}", 10 if i >= 8 else 100 - i) for i in range(12)], "label string, v int")
    rows = top_k(df, [F.col("v").desc(), F.col("label").asc()], 10).collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert [r["label"] for r in rows][-2:] == ["c08", "c09"]
    grouped = top_k_per_group(df.withColumn("g", F.col("v") % 2), ["g"], [F.col("v").desc(), F.col("label").asc()], 2)
    assert grouped.count() == 4


def test_frequent_items_bounds(spark):
    rng = random.Random(11)
    items = ["hot"] * 300 + ["warm"] * 120 + ["cool"] * 40 + [f"p{rng.randint(0, 2000)}" for _ in range(9540)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(6)
    n = len(items)
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    found = {r["item"]: r["est_items"] for r in frequent_items(df, "item", 0.01, 0.001).collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in found
        if item in found:
            assert abs(found[item] - count) <= 0.001 * n


def test_bernoulli_sample_is_reproducible(spark):
    df = spark.createDataFrame([(f"r{i}", i % 5) for i in range(20000)], "k string, s int")
    a = {r["k"] for r in bernoulli_sample(df, 0.1, 7, ["k"]).collect()}
    b = {r["k"] for r in bernoulli_sample(df.repartition(9), 0.1, 7, ["k"]).collect()}
    assert a == b
    assert abs(len(a) - 2000) <= 3 * (2000 ** 0.5) + 1


def test_city_normal_form():
    # Spellings invented for the test.
    assert city_normal_form("  São   Paulo ") == "sao paulo"
    assert city_normal_form("SAO PAULO") == "sao paulo"
    assert city_normal_form("ﬁgueira") == "figueira"
    assert city_normal_form(None) is None


def test_keyed_rows_read_without_a_shuffle(spark):
    df = spark.range(1000).select(F.format_string("%06d", "id").alias("k"))
    plan = assign_surrogate_keys(df, ["k"], "sk")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan


def test_surrogate_keys_stay_dense_when_ranges_are_coalesced(spark):
    rng = random.Random(9)
    keys = [f"{rng.getrandbits(48):012x}" for _ in range(2000)]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
        got = {r["k"]: r["sk"] for r in assign_surrogate_keys(df, ["k"], "sk").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert [got[k] for k in sorted(keys)] == list(range(1, len(keys) + 1))


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from martwright.operators.skew import frequent_key_lists, salted_join

    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 500}", i) for i in range(6000)] + [(None, -1), ("nodim", -2)]
    large = spark.createDataFrame(rows, "k string, v int").repartition(8)
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"d{i}") for i in range(500)], "k string, d string")
    hot = frequent_key_lists({"k": (large, "k")}, share=0.05)["k"]
    assert hot == ["hot"]
    got = salted_join(large, small, "k", hot)
    want = large.join(small, "k", "left")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert got.columns == want.columns


def test_positions_count_only_chosen_rows(spark):
    rows = spark.range(0, 50).select((F.lit(49) - F.col("id")).alias("id"))
    found = with_positions(rows, ["id"], num_partitions=4, among=F.col("id") % 3 == 0).orderBy("id").collect()
    assert [r._position for r in found] == [r.id // 3 if r.id % 3 == 0 else None for r in found]


def test_carried_on_keys_are_compared_once(spark):
    published = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "gone", 3)], "sk long, k string, v int")
    rows = spark.createDataFrame([("b", 20), ("new", 5), ("a", None)], "k string, v int")
    keyed = extend_surrogate_keys(rows, published, ["k"], "sk")
    assert sorted(map(tuple, keyed.collect())) == [(1, "a", None), (2, "b", 20), (3, "gone", 3), (4, "new", 5)]
    # Loads look members up and publish them: neither joins the tables again.
    assert "Exchange" not in keyed._jdf.queryExecution().executedPlan().toString()
