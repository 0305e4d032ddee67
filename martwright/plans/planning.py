"""Figures for planning stock, staff and carriers: the backlog of open orders
and the demand to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators.keys import materialize
from martwright.operators.skew import salted_join
from martwright.plans.model import UNKNOWN_CATEGORY, Marketplace

HORIZON = 13
"""Weeks of a forecast, and of each quarter that its trend is taken from."""
QUARTERS = 4


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders per day and customer state: still at the seller, in transit,
    and past their estimated date. An order is open from its purchase to the
    day before its delivery.

    Orders only add to the counts of the few days on which something about them
    changes; running sums over those give every day, however long orders are open.
    """
    mp = Marketplace.of(spark, data_dir)
    day = lambda column: F.to_date(column)
    orders = mp.orders_imputed.select(
        "customer_id",
        day("order_purchase_timestamp").alias("bought"),
        day("order_delivered_carrier_date").alias("sent"),
        day("order_delivered_customer_date").alias("delivered"),
        day("order_estimated_delivery_date").alias("estimated"),
    ).where("delivered > bought")
    states = mp.raw("customer_accounts").select("customer_id", "customer_state")
    placed = salted_join(orders, states, "customer_id", mp.hot_keys("customer_id"))

    def change(on, **counts) -> F.Column:
        return F.struct(on.alias("day"), *[F.coalesce(counts.get(c, F.lit(0)), F.lit(0)).alias(c) for c in ("open", "waiting", "late")])

    waits = (F.col("sent") > F.col("bought")).cast("int")
    overdue_from = F.greatest("bought", F.date_add("estimated", 1))
    late = (overdue_from < F.col("delivered")).cast("int")
    changes = F.array(
        change(F.col("bought"), open=F.lit(1), waiting=waits),
        change(F.least("sent", "delivered"), waiting=-waits),
        change(overdue_from, late=late),
        change(F.col("delivered"), open=F.lit(-1), late=-late),
    )
    per_day = (
        placed.select("customer_state", F.inline(changes))
        .where("open <> 0 OR waiting <> 0 OR late <> 0")
        .groupBy("customer_state", "day")
        .agg(*[F.sum(c).alias(c) for c in ("open", "waiting", "late")])
    )
    # One row per state and day: the windows are small.
    by_day = Window.partitionBy("customer_state").orderBy("day")
    running = per_day.select(
        "customer_state",
        "day",
        F.date_sub(F.lead("day").over(by_day), 1).alias("last"),
        *[F.sum(c).over(by_day).alias(c) for c in ("open", "waiting", "late")],
    )
    return running.where("open > 0").select(
        F.explode(F.sequence("day", "last")).alias("day"),
        "customer_state",
        F.col("open").alias("open_orders"),
        F.col("waiting").alias("at_seller"),
        (F.col("open") - F.col("waiting")).alias("in_transit"),
        F.col("late").alias("overdue"),
    )


def weekly_sales(mp: Marketplace, start: dt.date) -> DataFrame:
    """Items sold before ``start`` per category and week; ``weeks_ago`` is 0 for
    the seven days before it."""
    bought = F.to_date("order_purchase_timestamp")
    orders = mp.current_orders.select("order_id", F.floor((F.datediff(F.lit(start), bought) - 1) / 7).cast("int").alias("weeks_ago"))
    sold = mp.items.select("order_id", "product_id").join(orders.where("weeks_ago >= 0"), "order_id")
    # Summed per product first: a product that sells most joins as a few rows.
    per_product = sold.groupBy("product_id", "weeks_ago").agg(F.count("*").alias("items"))
    category = F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY)).alias("product_category_name")
    named = per_product.join(mp.raw("products").select("product_id", "product_category_name"), "product_id", "left")
    return named.groupBy(category, "weeks_ago").agg(F.sum("items").alias("items"))


def category_demand_forecast(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2018, 7, 1)) -> DataFrame:
    """Items of each category expected to be bought in each of the 13 weeks from
    ``start`` (a Sunday) on, learnt from earlier purchases only.

    All categories share one trend: the line through the median weeks of the
    last four quarters, which single sales days do not bend. Each category gets
    its share of the last year's items of it.
    """
    if start.isoweekday() != 7:
        raise ValueError(f"{start} is not a Sunday")
    sales = materialize(weekly_sales(Marketplace.of(spark, data_dir), start), "weekly-sales")
    totals = sales.groupBy("weeks_ago").agg(F.sum("items").alias("items"))
    first = sales.agg(F.max("weeks_ago").alias("first"))
    weeks = spark.range(HORIZON * QUARTERS).select(F.col("id").cast("int").alias("weeks_ago"))
    # One row per week of a year; quarters that began before the first sale
    # say nothing, but for the latest.
    quarter = F.floor(F.col("weeks_ago") / HORIZON)
    levels = (
        weeks.join(totals, "weeks_ago", "left")
        .crossJoin(first)
        .where((F.col("weeks_ago") <= F.col("first")) & ((quarter == 0) | ((quarter + 1) * HORIZON - 1 <= F.col("first"))))
        .groupBy(quarter.alias("quarter"))
        .agg(F.median(F.coalesce("items", F.lit(0))).alias("level"))
    )
    ahead = -F.col("quarter") * HORIZON
    trend = levels.agg(
        F.coalesce(F.regr_slope("level", ahead), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("level", ahead), F.max("level")).alias("level"),
    )
    recent = F.sum(F.when(F.col("weeks_ago") < HORIZON * QUARTERS, F.col("items")).otherwise(0))
    shares = sales.groupBy("product_category_name").agg(recent.alias("recent"))
    whole = shares.agg(F.sum("recent").alias("whole"))
    # The latest quarter's middle lies seven weeks before the first week ahead.
    expected = F.col("level") + F.col("slope") * (F.col("week") + (HORIZON + 1) // 2)
    return (
        shares.crossJoin(whole)
        .crossJoin(trend)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("week"))
        .select(
            "product_category_name",
            F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
            F.coalesce(F.greatest(F.lit(0.0), expected) * F.try_divide("recent", "whole"), F.lit(0.0)).alias("expected_items"),
        )
    )
