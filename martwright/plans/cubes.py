"""The order and review cubes, and the role-playing delivery matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import cents_sum
from martwright.operators.cube import grouping_sets_cube
from martwright.plans.model import Marketplace, star_source
from martwright.plans.star import calendar_role, clock_role, fact_hot_keys, fact_lookup

ORDER_LEVELS = {
    "all": [],
    "customer_state": ["customer_state"],
    "customer_city": ["customer_state", "customer_city"],
    "seller_state": ["seller_state"],
    "category": ["product_category_name_english"],
    "payment_type": ["payment_type"],
    "year": ["Year"],
    "quarter": ["Year", "Quarter"],
    "month": ["Year", "Quarter", "Month"],
    "hour": ["MilitaryHour"],
}
ORDER_ATTRIBUTES = [
    "customer_state", "customer_city", "seller_state", "product_category_name_english",
    "payment_type", "Year", "Quarter", "Month", "MilitaryHour",
]
REVIEW_LEVELS = {
    "all": [],
    "customer_state": ["customer_state"],
    "customer_city": ["customer_state", "customer_city"],
    "year": ["Year"],
    "quarter": ["Year", "Quarter"],
    "month": ["Year", "Quarter", "Month"],
    "hour": ["MilitaryHour"],
}
REVIEW_ATTRIBUTES = ["customer_state", "customer_city", "Year", "Quarter", "Month", "MilitaryHour"]


def order_star(mp: Marketplace, customer_columns: Sequence[str] = ()) -> DataFrame:
    """Order-fact rows with the attributes of every cube dimension (purchase
    role for calendar and clock; the keyed customer version) and further
    ``customer_columns``."""
    f = mp.fact_orders
    customer = mp.customer_history.select(
        F.col("customerID_SK").alias("customerID_FK"), "customer_state", "customer_city", *customer_columns
    )
    seller = mp.dim_seller.select(F.col("sellerID_SK").alias("sellerID_FK"), "seller_state")
    product = mp.dim_product.select(F.col("productID_SK").alias("productID_FK"), "product_category_name_english")
    payment = mp.dim_order_payments.select(F.col("paymentID_SK").alias("paymentID_FK"), "payment_type")
    cal = calendar_role(mp, "purchase", ["Year", "Quarter", "Month"])
    clock = clock_role(mp, "purchase", ["MilitaryHour"])
    hot = fact_hot_keys(f, ["customerID_FK", "sellerID_FK", "productID_FK"])
    f = fact_lookup(f, customer, "customerID_FK", hot=hot["customerID_FK"])
    f = fact_lookup(f, seller, "sellerID_FK", hot=hot["sellerID_FK"])
    f = fact_lookup(f, product, "productID_FK", hot=hot["productID_FK"])
    return (
        f.join(payment, "paymentID_FK", "left")
        .join(cal, "purchase_date_FK", "left")
        .join(clock, "purchase_time_FK", "left")
        .withColumnsRenamed(
            {"purchase_Year": "Year", "purchase_Quarter": "Quarter", "purchase_Month": "Month",
             "purchase_MilitaryHour": "MilitaryHour"}
        )
    )


def orders_cube(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Item count, price and freight with subtotals per level: customer and
    seller location, category, payment type, purchase calendar and hour."""
    mp = star_source(spark, data_dir, warehouse_dir)
    return grouping_sets_cube(
        order_star(mp),
        ORDER_LEVELS,
        ORDER_ATTRIBUTES,
        [
            F.count(F.lit(1)).cast("long").alias("item_rows"),
            cents_sum(F.col("price")).alias("price_sum"),
            cents_sum(F.col("freight_value")).alias("freight_sum"),
        ],
    )


def review_star(mp: Marketplace) -> DataFrame:
    """Review-fact rows with the attributes of every cube dimension."""
    customer = mp.customer_history.select(
        F.col("customerID_SK").alias("customerID_FK"), "customer_state", "customer_city"
    )
    return (
        fact_lookup(mp.fact_reviews, customer, "customerID_FK")
        .join(calendar_role(mp, "review", ["Year", "Quarter", "Month"]), "review_date_FK", "left")
        .join(clock_role(mp, "review", ["MilitaryHour"]), "review_time_FK", "left")
        .withColumnsRenamed(
            {"review_Year": "Year", "review_Quarter": "Quarter", "review_Month": "Month",
             "review_MilitaryHour": "MilitaryHour"}
        )
    )


def reviews_cube(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Review count, score sum and mean with subtotals per level: customer
    location, review calendar and hour. The mean is sum / count per level."""
    cube = grouping_sets_cube(
        review_star(star_source(spark, data_dir, warehouse_dir)),
        REVIEW_LEVELS,
        REVIEW_ATTRIBUTES,
        [
            F.count(F.lit(1)).cast("long").alias("review_count"),
            F.sum("review_score").cast("long").alias("score_sum"),
        ],
    )
    return cube.withColumn("score_mean", F.col("score_sum") / F.col("review_count"))


def delivery_role_matrix(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Item rows and distinct orders by purchase month against delivered month,
    the calendar joined once per role."""
    mp = star_source(spark, data_dir, warehouse_dir)
    joined = mp.fact_orders.join(calendar_role(mp, "purchase", ["Year", "Month"]), "purchase_date_FK").join(
        calendar_role(mp, "delivered", ["Year", "Month"]), "delivered_date_FK"
    )
    return joined.groupBy(
        F.col("purchase_Year").alias("purchase_year"),
        F.col("purchase_Month").alias("purchase_month"),
        F.col("delivered_Year").alias("delivered_year"),
        F.col("delivered_Month").alias("delivered_month"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("item_rows"),
        F.count_distinct("orderID_BK").cast("long").alias("distinct_orders"),
    )
