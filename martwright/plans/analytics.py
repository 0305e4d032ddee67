"""Analyses over the warehouse and the source model: delivery performance,
seller scorecards, cohorts, RFM scores, payment mix, routes and holidays,
plus approximate and sampled queries for very large volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.calendar import year_month
from martwright.functions.geo import haversine_km
from martwright.functions.money import cents, cents_sum, exact, exact_sum
from martwright.operators.keys import materialize, rank_below
from martwright.operators.ranking import top_k_per_group
from martwright.operators.sketches import bernoulli_sample, frequent_items
from martwright.plans.model import Marketplace, Published, star_source
from martwright.operators.skew import salted_join
from martwright.plans.star import calendar_role, clock_role, delivery_measures, fact_lookup, key_date

RFM_REFERENCE = dt.datetime(2018, 10, 18)
DISTANCE_BANDS = [(0.0, "0_50"), (50.0, "50_200"), (200.0, "200_500"), (500.0, "500_1000"), (1000.0, "1000_plus")]


def _delivery_sums() -> list:
    """Additive delivery measures (sums and counts), so they can be summed per
    key first and combined after a dimension join."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_known")).alias("_known_n"),
        F.sum("_days").alias("_days_sum"),
        F.count_if(F.col("_late")).alias("_late_n"),
    ]


def _delivery_finish(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        F.col("_rows").cast("long").alias("item_rows"),
        F.col("_known_n").cast("long").alias("known_rows"),
        F.try_divide(F.col("_days_sum").cast("double"), F.col("_known_n").cast("double")).alias("avg_delivery_days"),
        F.col("_late_n").cast("long").alias("late_deliveries"),
    )


def delivery_performance_by_state(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Delivery days and lateness per customer state (of the keyed version)."""
    mp = star_source(spark, data_dir, warehouse_dir)
    per_key = delivery_measures(mp.fact_orders).groupBy("customerID_FK").agg(*_delivery_sums())
    dim = mp.customer_history.select(F.col("customerID_SK").alias("customerID_FK"), "customer_state")
    per_state = per_key.join(dim, "customerID_FK").groupBy("customer_state").agg(
        *[F.sum(c).alias(c) for c in ["_rows", "_known_n", "_days_sum", "_late_n"]]
    )
    return _delivery_finish(per_state).select(
        "customer_state",
        "item_rows",
        "known_rows",
        "avg_delivery_days",
        "late_deliveries",
        F.try_divide(F.col("late_deliveries").cast("double"), F.col("known_rows").cast("double")).alias("late_share"),
    )


def seller_scorecard(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Per selling seller: revenue, rows, orders, delivery days and lateness,
    and the reviews of its orders (each review once per seller)."""
    mp = star_source(spark, data_dir, warehouse_dir)
    # Dealt out by order once: a seller's rows in an order become one there, which
    # counts the order and meets its reviews in place.
    pairs = delivery_measures(mp.fact_orders.repartition("orderID_BK")).groupBy("orderID_BK", "sellerID_FK").agg(
        exact_sum(F.col("price")).alias("_rev"), *_delivery_sums()
    )
    per_order = mp.fact_reviews.groupBy("orderID_BK").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_score")
    )
    sums = ["_rev", "_rows", "_known_n", "_days_sum", "_late_n", "_reviews", "_score"]
    sales = pairs.join(per_order, "orderID_BK", "left").groupBy("sellerID_FK").agg(
        F.count("orderID_BK").cast("long").alias("distinct_orders"), *[F.sum(c).alias(c) for c in sums]
    )
    dim = mp.dim_seller.select(F.col("sellerID_SK").alias("sellerID_FK"), "sellerID_BK")
    joined = _delivery_finish(sales).join(dim, "sellerID_FK")
    return joined.select(
        "sellerID_BK",
        cents(F.col("_rev")).alias("revenue"),
        "item_rows",
        "distinct_orders",
        "avg_delivery_days",
        "late_deliveries",
        F.coalesce(F.col("_reviews"), F.lit(0)).cast("long").alias("review_count"),
        F.try_divide(F.col("_score").cast("double"), F.col("_reviews").cast("double")).alias("avg_review_score"),
    )


def review_score_by_delay(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Mean review score by how late (in days past the estimate) orders arrived."""
    mp = star_source(spark, data_dir, warehouse_dir)
    orders = mp.fact_orders.groupBy("orderID_BK").agg(
        F.first("delivered_date_FK").alias("d"), F.first("estimated_date_FK").alias("e")
    )
    delay = F.datediff(key_date(F.col("d")), key_date(F.col("e")))
    bucket = (
        F.when(F.col("d") == -1, F.lit("unknown"))
        .when(delay <= 0, F.lit("on_time"))
        .when(delay <= 3, F.lit("1_3"))
        .when(delay <= 7, F.lit("4_7"))
        .when(delay <= 14, F.lit("8_14"))
        .otherwise(F.lit("over_14"))
    )
    per_order = mp.fact_reviews.groupBy("orderID_BK").agg(
        F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_score")
    )
    return (
        orders.withColumn("bucket", bucket)
        .join(per_order, "orderID_BK", "left")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
            F.try_divide(F.sum("_score").cast("double"), F.sum("_reviews").cast("double")).alias("avg_review_score"),
        )
    )


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and value per purchase month and payment type, with each
    type's share of the month's value."""
    mp = Marketplace.of(spark, data_dir)
    months = mp.current_orders.select("order_id", year_month(F.col("order_purchase_timestamp")).alias("purchase_month"))
    per = mp.payments.join(months, "order_id").groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        exact_sum(F.col("payment_value")).alias("_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    # One row per month and type: the month window is small.
    month_total = F.sum("_value").over(Window.partitionBy("purchase_month"))
    return per.select(
        "purchase_month",
        "payment_type",
        "payments",
        cents(F.col("_value")).alias("value"),
        F.when(month_total != 0, F.col("_value").cast("double") / month_total.cast("double")).alias("value_share"),
        "avg_installments",
    )


def payment_installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, orders, value and installments per payment type and band of
    the whole order's value, for planning credit offers."""
    payments = Marketplace.of(spark, data_dir).payments
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum(F.col("payment_value")).alias("_value"),
        F.sum("payment_installments").alias("_sum"),
        F.max("payment_installments").alias("_max"),
        F.count_if(F.col("payment_installments") > 1).alias("_split"),
    )
    # An order has a row per payment type: the window's groups are tiny.
    whole = F.round(F.sum("_value").over(Window.partitionBy("order_id")), 2)
    band = F.when(whole < 50, "under_50").when(whole < 100, "50_100").when(whole < 200, "100_200").when(whole < 500, "200_500")
    return per_order.withColumn("value_band", band.otherwise("500_plus")).groupBy("payment_type", "value_band").agg(
        F.sum("_n").cast("long").alias("payments"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        cents(F.sum("_value")).alias("value"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_installments"),
        F.max("_max").cast("smallint").alias("max_installments"),
        (F.sum("_split") / F.sum("_n")).alias("installment_share"),
    )


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order's items cost beside what was paid: unpaid, underpaid and
    overpaid orders, and payments without items."""
    mp = Marketplace.of(spark, data_dir)
    amount = lambda column: F.round(exact(F.col(column)), 2)
    cost = mp.items.groupBy("order_id").agg(F.sum(amount("price") + amount("freight_value")).alias("_cost"))
    paid = mp.payments.groupBy("order_id").agg(F.sum(amount("payment_value")).alias("_paid"))
    status = mp.current_orders.select("order_id", "order_status")
    none = F.lit(0).cast("decimal(20,2)")
    difference = F.coalesce("_paid", none) - F.coalesce("_cost", none)
    return cost.join(paid, "order_id", "full").join(status, "order_id", "left").select(
        "order_id",
        "order_status",
        F.coalesce("_cost", none).cast("double").alias("items_value"),
        F.coalesce("_paid", none).cast("double").alias("paid_value"),
        difference.cast("double").alias("difference"),
        F.when(F.col("_cost").isNull(), "no_items")
        .when(F.col("_paid").isNull(), "no_payment")
        .when(difference == 0, "balanced")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
        .alias("finding"),
    )


def person_orders(mp: Marketplace, *columns: str) -> DataFrame:
    """Current orders whose account exists, with the account's person and
    further ``columns`` of the order."""
    persons = mp.raw("customer_accounts").select("customer_id", "customer_unique_id")
    orders = mp.current_orders.select("order_id", "customer_id", "order_purchase_timestamp", *columns)
    return salted_join(orders, persons, "customer_id", mp.hot_keys("customer_id"), how="inner").select(
        "order_id", "customer_unique_id", "order_purchase_timestamp", *columns
    )


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of persons (across their accounts) with two or more orders."""
    mp = Marketplace.of(spark, data_dir)
    per_person = person_orders(mp).groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("_orders"))
    return per_person.agg(
        F.count(F.lit(1)).cast("long").alias("persons"),
        F.count_if(F.col("_orders") >= 2).cast("long").alias("repeat_persons"),
        F.sum("_orders").alias("_orders"),
    ).select(
        "persons",
        "repeat_persons",
        F.try_divide(F.col("repeat_persons").cast("double"), F.col("persons").cast("double")).alias("repeat_rate"),
        F.try_divide(F.col("_orders").cast("double"), F.col("persons").cast("double")).alias("orders_per_person"),
    )


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons of each first-purchase month ordering again n months later."""
    mp = Marketplace.of(spark, data_dir)
    ts = F.col("order_purchase_timestamp")
    active = person_orders(mp).select(
        "customer_unique_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("_m")
    ).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    per = active.join(first, "customer_unique_id").groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since")).agg(
        F.count(F.lit(1)).cast("long").alias("active_persons")
    )
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    return per.join(sizes, "_c").select(
        cohort.alias("cohort"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_persons",
        "cohort_size",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"),
    )


def _purchase_month_index() -> F.Column:
    key = F.col("purchase_date_FK")
    return (F.floor(key / 10000) * 12 + F.floor(key / 100) % 100 - 1).cast("int")


def _month_text(index: F.Column) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def category_revenue_growth(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Revenue per English category and purchase month, against the same
    category's revenue in the month before."""
    mp = star_source(spark, data_dir, warehouse_dir)
    per_key = mp.fact_orders.groupBy("productID_FK", _purchase_month_index().alias("_m")).agg(
        exact_sum(F.col("price")).alias("_rev")
    )
    dim = mp.dim_product.select(F.col("productID_SK").alias("productID_FK"), "product_category_name_english")
    per = per_key.join(dim, "productID_FK").groupBy("product_category_name_english", "_m").agg(
        F.sum("_rev").alias("_rev")
    )
    prev = per.select("product_category_name_english", (F.col("_m") + 1).alias("_m"), F.col("_rev").alias("_prev"))
    return per.join(prev, ["product_category_name_english", "_m"], "left").select(
        "product_category_name_english",
        _month_text(F.col("_m")).alias("purchase_month"),
        cents(F.col("_rev")).alias("revenue"),
        cents(F.col("_prev")).alias("prev_revenue"),
        F.when(
            F.col("_prev") != 0, (F.col("_rev") - F.col("_prev")).cast("double") / F.col("_prev").cast("double")
        ).alias("growth"),
    )


def _per_route(mp: Marketplace, measures: list) -> DataFrame:
    """Fact measures summed per (seller key, customer key) before the two
    dimension joins."""
    return delivery_measures(mp.fact_orders).groupBy("sellerID_FK", "customerID_FK").agg(*measures)


def freight_share_by_route(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Freight and its share of order value per seller-state to customer-state route."""
    mp = star_source(spark, data_dir, warehouse_dir)
    per = _per_route(
        mp,
        [F.count(F.lit(1)).alias("_n"), exact_sum(F.col("price")).alias("_p"), exact_sum(F.col("freight_value")).alias("_f")],
    )
    seller = mp.dim_seller.select(F.col("sellerID_SK").alias("sellerID_FK"), "seller_state")
    customer = mp.customer_history.select(F.col("customerID_SK").alias("customerID_FK"), "customer_state")
    routes = per.join(seller, "sellerID_FK").join(customer, "customerID_FK").groupBy("seller_state", "customer_state").agg(
        F.sum("_n").cast("long").alias("item_rows"), F.sum("_p").alias("_p"), F.sum("_f").alias("_f")
    )
    total = F.col("_p") + F.col("_f")
    return routes.select(
        "seller_state",
        "customer_state",
        "item_rows",
        cents(F.col("_p")).alias("price_sum"),
        cents(F.col("_f")).alias("freight_sum"),
        F.when(total != 0, F.col("_f").cast("double") / total.cast("double")).alias("freight_share"),
    )


def delivery_days_by_distance(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Delivery days and lateness by seller-to-customer distance band."""
    mp = star_source(spark, data_dir, warehouse_dir)
    per = _per_route(mp, _delivery_sums())
    seller = mp.dim_seller.select(
        F.col("sellerID_SK").alias("sellerID_FK"), F.col("seller_geolocation_lat").alias("slat"),
        F.col("seller_geolocation_lng").alias("slng"),
    )
    customer = mp.customer_history.select(
        F.col("customerID_SK").alias("customerID_FK"), F.col("customer_geolocation_lat").alias("clat"),
        F.col("customer_geolocation_lng").alias("clng"),
    )
    located = per.join(seller, "sellerID_FK").join(customer, "customerID_FK")
    km = haversine_km(F.col("slat"), F.col("slng"), F.col("clat"), F.col("clng"))
    unknown = F.lit(False)
    for lat, lng in (("slat", "slng"), ("clat", "clng")):
        unknown = unknown | F.col(lat).isNull() | F.col(lng).isNull() | ((F.col(lat) == 0) & (F.col(lng) == 0))
    band = F.lit(DISTANCE_BANDS[0][1])
    for lower, name in DISTANCE_BANDS[1:]:
        band = F.when(km >= lower, F.lit(name)).otherwise(band)
    band = F.when(unknown, F.lit("unknown")).otherwise(band)
    per_band = located.groupBy(band.alias("band")).agg(
        *[F.sum(c).alias(c) for c in ["_rows", "_known_n", "_days_sum", "_late_n"]]
    )
    return _delivery_finish(per_band).select("band", "item_rows", "known_rows", "avg_delivery_days", "late_deliveries")


def hourly_purchase_profile(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Orders, rows and revenue by purchase weekday and hour."""
    mp = star_source(spark, data_dir, warehouse_dir)
    star = mp.fact_orders.join(calendar_role(mp, "purchase", ["DayOfWeek"]), "purchase_date_FK").join(
        clock_role(mp, "purchase", ["MilitaryHour"]), "purchase_time_FK"
    )
    return star.groupBy(
        F.col("purchase_DayOfWeek").alias("DayOfWeek"), F.col("purchase_MilitaryHour").alias("MilitaryHour")
    ).agg(
        F.count_distinct("orderID_BK").cast("long").alias("distinct_orders"),
        F.count(F.lit(1)).cast("long").alias("item_rows"),
        cents_sum(F.col("price")).alias("revenue"),
    )


def holiday_sales(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Revenue per sales day on each named holiday against ordinary days."""
    mp = star_source(spark, data_dir, warehouse_dir)
    star = mp.fact_orders.join(calendar_role(mp, "purchase", ["Holiday_name_en"]), "purchase_date_FK")
    per = star.groupBy(F.coalesce(F.col("purchase_Holiday_name_en"), F.lit("none")).alias("holiday")).agg(
        F.count_distinct("purchase_date_FK").cast("long").alias("sales_days"),
        F.count(F.lit(1)).cast("long").alias("item_rows"),
        cents_sum(F.col("price")).alias("revenue"),
    )
    return per.withColumn("revenue_per_day", F.col("revenue") / F.col("sales_days"))


def top_sellers_per_state(spark: SparkSession, data_dir: str, k: int = 3, warehouse_dir: Published = None) -> DataFrame:
    """The k highest-revenue sellers of each seller state."""
    mp = star_source(spark, data_dir, warehouse_dir)
    per_key = mp.fact_orders.groupBy("sellerID_FK").agg(exact_sum(F.col("price")).alias("_rev"))
    dim = mp.dim_seller.select(F.col("sellerID_SK").alias("sellerID_FK"), "sellerID_BK", "seller_state")
    ranked = top_k_per_group(
        per_key.join(dim, "sellerID_FK"), ["seller_state"], [F.col("_rev").desc(), F.col("sellerID_BK").asc()], k
    )
    return ranked.select("seller_state", "rank", "sellerID_BK", cents(F.col("_rev")).alias("revenue"))


def customer_rfm_scores(spark: SparkSession, data_dir: str, reference: dt.datetime = RFM_REFERENCE) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per person, by rank
    among all persons (ties share a score)."""
    mp = Marketplace.of(spark, data_dir)
    orders = person_orders(mp)
    spend = orders.join(mp.items.select("order_id", "price"), "order_id").groupBy("customer_unique_id").agg(
        exact_sum(F.col("price")).alias("_money")
    )
    per = (
        orders.groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("_last"),
            F.count_distinct("order_id").cast("long").alias("frequency"),
        )
        .join(spend, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            F.timestamp_diff("DAY", F.col("_last"), F.lit(reference)).cast("int").alias("recency_days"),
            "frequency",
            F.coalesce(F.col("_money"), exact(F.lit(0))).alias("_money"),
        )
    )
    per = materialize(per, "person-purchases")  # each of the three ranks reads it twice
    ranked = rank_below(rank_below(rank_below(per, "recency_days", "_rr"), "frequency", "_fr"), "_money", "_mr")
    n = per.agg(F.count(F.lit(1)).alias("_n"))

    def quintile(rank: str):
        return F.floor(F.lit(5) * (F.col(rank) - 1) / F.col("_n")).cast("int")

    return ranked.crossJoin(F.broadcast(n)).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        cents(F.col("_money")).alias("monetary"),
        (5 - quintile("_rr")).alias("r_score"),
        (1 + quintile("_fr")).alias("f_score"),
        (1 + quintile("_mr")).alias("m_score"),
    )


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct persons per purchase month (HyperLogLog++, a few KB
    of state per month whatever the volume) beside the exact order count."""
    mp = Marketplace.of(spark, data_dir)
    return person_orders(mp).groupBy(year_month(F.col("order_purchase_timestamp")).alias("purchase_month")).agg(
        F.approx_count_distinct("customer_unique_id", relative_error).cast("double").alias("approx_persons"),
        F.count(F.lit(1)).cast("long").alias("orders"),
    )


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per
    customer state (rank error about 1/accuracy of the group)."""
    mp = Marketplace.of(spark, data_dir)
    known = delivery_measures(mp.fact_orders).where(F.col("_known"))
    dim = mp.customer_history.select(F.col("customerID_SK").alias("customerID_FK"), "customer_state")
    per = fact_lookup(known, dim, "customerID_FK", how="inner").groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("known_rows"),
        F.percentile_approx("_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per.select(
        "customer_state",
        "known_rows",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.00025) -> DataFrame:
    """Products on at least ``support`` of item rows, with estimated counts,
    from one pass of per-task frequent-item summaries."""
    mp = Marketplace.of(spark, data_dir)
    found = frequent_items(mp.items, "product_id", support, error)
    # Keep estimates halfway between the lower acceptance bound and support.
    return found.where(F.col("est_items") >= F.lit(support * 0.75) * F.col("total_rows")).select(
        "product_id", "est_items"
    )


def stratified_review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the distinct reviews of every score, each review
    equally likely and the same sample for the same seed."""
    mp = Marketplace.of(spark, data_dir)
    return bernoulli_sample(mp.raw("order_reviews").distinct(), fraction, seed, ["review_id", "order_id"])


def review_answer_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long reviews wait for an answer, per customer state of the
    reviewing customer (its current version): reviews, mean and longest
    hours from review creation to answer, and the share answered within a day."""
    mp = Marketplace.of(spark, data_dir)
    reviews = mp.raw("order_reviews").dropDuplicates(["review_id", "order_id"]).select(
        "order_id",
        (F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3600.0).alias("_hours"),
    )
    customers = mp.current_orders.select("order_id", "customer_id").join(
        mp.customer_history.where(F.col("is_current") == 1).select(
            F.col("customerID_BK").alias("customer_id"), "customer_state"
        ),
        "customer_id",
    )
    return (
        reviews.join(customers, "order_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("reviews"),
            F.avg("_hours").alias("avg_answer_hours"),
            F.max("_hours").alias("max_answer_hours"),
            (F.count_if(F.col("_hours") <= 24) / F.count(F.lit(1))).alias("answered_within_day"),
        )
    )


def seller_handover_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month: items sold, items handed to the carrier
    (a carrier date is stored), items handed over by their shipping limit, and
    that on-time share of the handed-over items. Uses the stored carrier
    dates, not imputed ones; items are grouped map-side first, so a seller
    with a large share of items costs no single task more than its share."""
    mp = Marketplace.of(spark, data_dir)
    orders = mp.current_orders.select(
        "order_id", "order_delivered_carrier_date", year_month(F.col("order_purchase_timestamp")).alias("purchase_month")
    )
    rows = mp.items.select("order_id", "seller_id", "shipping_limit_date").join(orders, "order_id")
    handed = F.col("order_delivered_carrier_date").isNotNull()
    per = rows.groupBy("seller_id", "purchase_month").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.count_if(handed).cast("long").alias("handed_over"),
        F.count_if(handed & (F.col("order_delivered_carrier_date") <= F.col("shipping_limit_date"))).cast("long").alias(
            "on_time"
        ),
    )
    return per.withColumn(
        "on_time_share", F.try_divide(F.col("on_time").cast("double"), F.col("handed_over").cast("double"))
    )
