"""The five dashboard pages: sales, customers, delivery, sellers, reviews.

Every query takes optional ``years`` and ``months`` (the page slicer): order
measures select fact rows by purchase date, review measures by review date.
Month charts pool the selected years. Money is summed exactly and rounded to
cents; top-k ties break by label in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import cents, cents_sum, exact_sum
from martwright.operators.profiling import union_all
from martwright.operators.ranking import top_k
from martwright.plans.model import Marketplace, star_source
from martwright.plans.star import (
    customer_business_ids,
    delivery_aggregates,
    delivery_measures,
    orders_with_purchase_calendar,
    reviews_with_calendar,
)
from martwright.session import new_scratch_path
from martwright.sources.store import TableStore


def _orders(spark, data_dir, years, months, warehouse_dir=None) -> tuple[Marketplace, DataFrame]:
    mp = star_source(spark, data_dir, warehouse_dir)
    return mp, orders_with_purchase_calendar(mp, years, months)


def _order_counts(mp: Marketplace, rows: DataFrame) -> DataFrame:
    """One row: total_orders, distinct_orders, total_customers, revenue."""
    base = rows.agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_distinct("orderID_BK").cast("long").alias("distinct_orders"),
        cents_sum(F.col("price")).alias("revenue"),
    )
    customers = customer_business_ids(mp, rows).agg(
        F.count_distinct("customerID_BK").cast("long").alias("total_customers")
    )
    return base.crossJoin(customers)


def sales_kpis(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Sales headline: fact rows, distinct orders, revenue, distinct customers
    and the mean review score of the slice."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    reviews = reviews_with_calendar(mp, years, months).agg(
        F.avg("review_score").alias("avg_review_score")
    )
    return _order_counts(mp, rows).crossJoin(reviews).select(
        "total_orders", "distinct_orders", "revenue", "total_customers", "avg_review_score"
    )


def revenue_by_month(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue and item rows per calendar month, selected years pooled."""
    _, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    return rows.groupBy(F.col("purchase_Month").alias("Month")).agg(
        F.first("purchase_MonthName").alias("MonthName"),
        cents_sum(F.col("price")).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("item_rows"),
    )


def _revenue_by(rows: DataFrame, fk: str, dim: DataFrame, label: str) -> DataFrame:
    """Exact revenue per dimension attribute: summed per key first, so the
    dimension join moves one row per key."""
    per_key = rows.groupBy(fk).agg(exact_sum(F.col("price")).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    return per_key.join(dim, fk).groupBy(label).agg(F.sum("_rev").alias("_rev"), F.sum("_n").cast("long").alias("item_rows"))


def top_categories_by_revenue(spark: SparkSession, data_dir: str, k: int = 10, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """The k English categories with the highest revenue."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    dim = mp.dim_product.select(F.col("productID_SK").alias("productID_FK"), "product_category_name_english")
    per = _revenue_by(rows, "productID_FK", dim, "product_category_name_english")
    best = top_k(per, [F.col("_rev").desc(), F.col("product_category_name_english").asc()], k)
    return best.select("rank", "product_category_name_english", cents(F.col("_rev")).alias("revenue"))


def customer_kpis(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Customer headline: fact rows, distinct orders and customers, orders per customer."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    counts = _order_counts(mp, rows)
    return counts.select(
        "total_orders",
        "distinct_orders",
        "total_customers",
        F.try_divide(F.col("total_orders").cast("double"), F.col("total_customers").cast("double")).alias(
            "orders_per_customer"
        ),
    )


def _orders_by_customer_attribute(mp: Marketplace, rows: DataFrame, attribute: str) -> DataFrame:
    """Fact rows and distinct orders per attribute of the keyed customer
    version. An order has one customer, so distinct orders per customer add up."""
    per_key = rows.groupBy("customerID_FK").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("orderID_BK").alias("_d")
    )
    dim = mp.customer_history.select(F.col("customerID_SK").alias("customerID_FK"), attribute)
    return per_key.join(dim, "customerID_FK").groupBy(attribute).agg(
        F.sum("_n").cast("long").alias("orders"), F.sum("_d").cast("long").alias("distinct_orders")
    )


def top_cities_by_orders(spark: SparkSession, data_dir: str, k: int = 10, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """The k customer cities (as stored) with the most fact rows."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    per = _orders_by_customer_attribute(mp, rows, "customer_city")
    return top_k(per, [F.col("orders").desc(), F.col("customer_city").asc()], k)


def top_states_by_orders(spark: SparkSession, data_dir: str, k: int = 10, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """The k customer states (as stored) with the most fact rows."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    per = _orders_by_customer_attribute(mp, rows, "customer_state")
    return top_k(per, [F.col("orders").desc(), F.col("customer_state").asc()], k)


def delivery_kpis(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Delivery headline: mean delivery days and late deliveries over rows
    with a known delivery date, and all fact rows of the slice."""
    _, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    return delivery_measures(rows).agg(*delivery_aggregates(), F.count(F.lit(1)).cast("long").alias("total_orders"))


def delivery_days_by_month(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Mean delivery days per purchase month, selected years pooled."""
    _, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    return delivery_measures(rows).groupBy(F.col("purchase_Month").alias("Month")).agg(
        F.first("purchase_MonthName").alias("MonthName"), *delivery_aggregates()
    )


def orders_by_status(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Fact rows, distinct orders and share of all rows per order status."""
    _, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    per = rows.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.count_distinct("orderID_BK").cast("long").alias("distinct_orders")
    )
    total = per.agg(F.sum("orders").alias("_total"))
    # One row per status: the total joins as a one-row broadcast.
    return per.crossJoin(F.broadcast(total)).select(
        "order_status", "orders", "distinct_orders", (F.col("orders") / F.col("_total")).alias("share")
    )


def seller_kpis(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Seller headline: sellers with at least one row, and revenue."""
    _, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    return rows.agg(
        F.count_distinct("sellerID_FK").cast("long").alias("total_sellers"), cents_sum(F.col("price")).alias("revenue")
    )


def top_sellers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """The k sellers with the highest revenue."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    dim = mp.dim_seller.select(F.col("sellerID_SK").alias("sellerID_FK"), "sellerID_BK")
    per = _revenue_by(rows, "sellerID_FK", dim, "sellerID_BK")
    best = top_k(per, [F.col("_rev").desc(), F.col("sellerID_BK").asc()], k)
    return best.select("rank", "sellerID_BK", cents(F.col("_rev")).alias("revenue"), "item_rows")


def top_seller_cities_by_revenue(spark: SparkSession, data_dir: str, k: int = 10, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """The k seller cities (as stored) with the highest revenue."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    dim = mp.dim_seller.select(F.col("sellerID_SK").alias("sellerID_FK"), "seller_city")
    per = _revenue_by(rows, "sellerID_FK", dim, "seller_city")
    best = top_k(per, [F.col("_rev").desc(), F.col("seller_city").asc()], k)
    return best.select("rank", "seller_city", cents(F.col("_rev")).alias("revenue"))


def review_kpis(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Review headline: mean score and count of the selected reviews, and the
    selected order-fact rows; the facts are aggregated apart, never joined."""
    mp, rows = _orders(spark, data_dir, years, months, warehouse_dir)
    reviews = reviews_with_calendar(mp, years, months).agg(
        F.avg("review_score").alias("avg_review_score"), F.count(F.lit(1)).cast("long").alias("review_count")
    )
    orders = rows.agg(F.count(F.lit(1)).cast("long").alias("total_orders"))
    return reviews.crossJoin(orders)


def review_score_distribution(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Reviews per score and their share of the selected reviews."""
    mp = star_source(spark, data_dir, warehouse_dir)
    per = reviews_with_calendar(mp, years, months).groupBy("review_score").agg(
        F.count(F.lit(1)).cast("long").alias("reviews")
    )
    total = per.agg(F.sum("reviews").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "review_score", "reviews", (F.col("reviews") / F.col("_total")).alias("share")
    )


def review_score_by_month(spark: SparkSession, data_dir: str, years=None, months=None, warehouse_dir: str | None = None) -> DataFrame:
    """Mean review score per review month, selected years pooled."""
    mp = star_source(spark, data_dir, warehouse_dir)
    rows = reviews_with_calendar(mp, years, months).where(F.col("review_date_FK").isNotNull())
    return rows.groupBy(F.col("review_Month").alias("Month")).agg(
        F.first("review_MonthName").alias("MonthName"),
        F.avg("review_score").alias("avg_review_score"),
        F.count(F.lit(1)).cast("long").alias("review_count"),
    )


PAGES = {
    "sales": sales_kpis,
    "customers": customer_kpis,
    "delivery": delivery_kpis,
    "sellers": seller_kpis,
    "reviews": review_kpis,
}
CHARTS = {
    "revenue_by_month": revenue_by_month,
    "top_categories_by_revenue": top_categories_by_revenue,
    "top_cities_by_orders": top_cities_by_orders,
    "top_states_by_orders": top_states_by_orders,
    "delivery_days_by_month": delivery_days_by_month,
    "orders_by_status": orders_by_status,
    "top_sellers_by_revenue": top_sellers_by_revenue,
    "top_seller_cities_by_revenue": top_seller_cities_by_revenue,
    "review_score_distribution": review_score_distribution,
    "review_score_by_month": review_score_by_month,
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    years=None,
    months=None,
    store_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh all five pages for one slice: store every chart's rows and
    return every headline figure in long form (page, metric, value)."""
    store = TableStore(spark, store_dir or new_scratch_path(spark, "dashboard"))
    store.publish(
        {name: fn(spark, data_dir, years=years, months=months, warehouse_dir=warehouse_dir) for name, fn in CHARTS.items()},
        state={"years": years, "months": months},
    )
    longs = []
    for page, fn in PAGES.items():
        kpis = fn(spark, data_dir, years=years, months=months, warehouse_dir=warehouse_dir)
        items = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in kpis.columns]
        longs.append(
            kpis.select(F.explode(F.array(*items)).alias("m")).select(F.lit(page).alias("page"), "m.metric", "m.value")
        )
    return union_all(longs)
