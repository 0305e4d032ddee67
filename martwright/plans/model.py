"""The marketplace model: every derived table as a lazily built DataFrame.

``Marketplace.of(spark, data_dir)`` reads the raw extracts once (schemas
enforced) and builds each table on first use, so jobs that need the fact and
its dimensions share one plan per table. A few steps run jobs while
building: surrogate keys (see ``operators.keys``), the intermediates that
many later steps read (current orders, zip prefixes, fact lines, history
versions), which are written once to the shared checkpoint folder, and the
short list of frequent customer, seller and product ids.

Join strategy: the calendar, the clock, the zip-prefix table (a 5-digit prefix
bounds it to 100,000 rows) and the category dictionary (fixed size) are
broadcast explicitly. Lookups of customers, sellers and products at fact
grain salt the frequent ids (``operators.skew``). Every other join is left to
adaptive execution, which broadcasts a side only when its measured size is
under the threshold.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import calendar as cal
from martwright.operators.cleaning import backfill_parents, fill_defaults, latest_per_key
from martwright.operators.keys import assign_surrogate_keys, extend_surrogate_keys, materialize, with_positions
from martwright.operators.scd2 import HistorySpec, apply_history, classify_changes
from martwright.operators.skew import frequent_key_lists, salted_join
from martwright.plans import calendar as calendar_plan
from martwright.sources.extracts import conform_schema, read_extract
from martwright.sources.schemas import (
    DIM_CUSTOMER,
    DIM_ORDER_PAYMENTS,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    FACT_ORDERS_ALL_PAYMENTS,
    FACT_REVIEWS,
    RAW_EXTRACTS,
    ROLE_COLUMNS,
    ROLES,
)
from martwright.sources.store import TableStore

DEFAULT_CUSTOMER_AS_OF = dt.datetime(2018, 11, 1)
SENTINEL = cal.SENTINEL_TIMESTAMP
PLACEHOLDER_CITY = "unknown"
UNKNOWN_CATEGORY = "unknown"
PRODUCT_NUMBERS = [
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
CUSTOMER_HISTORY = HistorySpec(
    surrogate_key="customerID_SK",
    business_key="customerID_BK",
    tracked=(
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "customer_geolocation_lat",
        "customer_geolocation_lng",
    ),
)


def impute_order_dates(orders: DataFrame) -> DataFrame:
    """Fill missing milestone times by status; non-NULL values stay.

    Approval: the purchase time if delivered, else the sentinel. Carrier: the
    sentinel if canceled or created, else the purchase time. Delivery: the
    sentinel if canceled or created, else the estimated date.
    """
    status = F.col("order_status")
    sentinel = F.lit(SENTINEL).cast("timestamp_ntz")
    not_started = status.isin("canceled", "created")
    approved = F.when(status == "delivered", F.col("order_purchase_timestamp")).otherwise(sentinel)
    carrier = F.when(not_started, sentinel).otherwise(F.col("order_purchase_timestamp"))
    delivered = F.when(not_started, sentinel).otherwise(F.col("order_estimated_delivery_date"))
    return orders.withColumns(
        {
            "order_approved_at": F.coalesce(F.col("order_approved_at"), approved),
            "order_delivered_carrier_date": F.coalesce(F.col("order_delivered_carrier_date"), carrier),
            "order_delivered_customer_date": F.coalesce(F.col("order_delivered_customer_date"), delivered),
        }
    )


def exact_mean(x: Column) -> Column:
    """Mean of doubles computed over exact decimals, so the result does not
    depend on partitioning or summation order."""
    return F.avg(x.cast("decimal(32,17)")).cast("double")


def role_date_key(ts: Column) -> Column:
    """Calendar key of a milestone: -1 for the sentinel, else yyyymmdd."""
    return F.when(F.to_date(ts) == F.lit(cal.SENTINEL_DATE), F.lit(cal.UNKNOWN_DATE_KEY)).otherwise(cal.date_key(ts))


class Marketplace:
    """Lazily built tables of one marketplace data folder.

    Use ``Marketplace.of(spark, data_dir)`` to share one model per session and
    folder: tables that assign keys are materialized once and every job of the
    session reuses them. The extracts must not change under a running session;
    ``Marketplace.forget()`` drops the shared models. Loads into a store use a
    model of their own, ``Marketplace(..., store=store)``: it reads the extracts
    anew and keeps the keys of the dimensions published there. ``extracts`` take
    the place of those in the folder.
    """

    _shared: dict[tuple, "Marketplace"] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, **params) -> "Marketplace":
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), tuple(sorted(params.items())))
        if key not in cls._shared:
            cls._shared[key] = cls(spark, data_dir, **params)
        return cls._shared[key]

    @classmethod
    def forget(cls) -> None:
        cls._shared.clear()

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        calendar_start: dt.date = calendar_plan.DEFAULT_START,
        calendar_end: dt.date = calendar_plan.DEFAULT_END,
        customer_as_of: dt.datetime = DEFAULT_CUSTOMER_AS_OF,
        store: TableStore | None = None,
        extracts: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.store = store
        self.data_dir = data_dir
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.customer_as_of = customer_as_of
        self._raw: dict[str, DataFrame] = dict(extracts or {})
        self._hot: dict[str, list] = {}

    # ---- raw extracts -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_extract(self.spark, self.data_dir, name)
        return self._raw[name]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_EXTRACTS}

    # ---- source model ---------------------------------------------------
    def current_orders_from(self, headers: DataFrame) -> DataFrame:
        """One row per order: its latest extract."""
        return latest_per_key(headers, ["order_id"], "extracted_at")

    @cached_property
    def current_orders(self) -> DataFrame:
        """Materialized: analyses and source tables of orders read it."""
        return materialize(self.current_orders_from(self.raw("order_headers")))

    @cached_property
    def geolocation(self) -> DataFrame:
        """One row per zip prefix: mean coordinates, greatest city and state
        (binary order, chosen independently).

        Means are taken over exact decimals: a floating-point sum depends on
        the order partial sums meet, and the customer history compares
        coordinates exactly, so they must come out the same on every run.
        """
        deduped = self.raw("geo_points").groupBy("geolocation_zip_code_prefix").agg(
            exact_mean(F.col("geolocation_lat")).alias("geolocation_lat"),
            exact_mean(F.col("geolocation_lng")).alias("geolocation_lng"),
            F.max("geolocation_city").alias("geolocation_city"),
            F.max("geolocation_state").alias("geolocation_state"),
        )
        # At most 100,000 rows (5-digit prefixes): written once, read by
        # every dimension and check instead of re-aggregating all points.
        return materialize(deduped, "geolocation")

    @cached_property
    def zip_prefixes(self) -> DataFrame:
        """Deduplicated map points plus placeholders for seller, then
        customer, zip prefixes without a point; ``origin`` tells which."""
        defaults = {
            "geolocation_lat": 0.0,
            "geolocation_lng": 0.0,
            "geolocation_city": PLACEHOLDER_CITY,
            "geolocation_state": PLACEHOLDER_CITY,
            "origin": None,
        }
        points = self.geolocation.withColumn("origin", F.lit("points"))
        with_sellers = backfill_parents(
            points, "geolocation_zip_code_prefix", self.raw("sellers"), "seller_zip_code_prefix",
            {**defaults, "origin": "seller"},
        )
        return materialize(
            backfill_parents(
                with_sellers, "geolocation_zip_code_prefix", self.raw("customer_accounts"), "customer_zip_code_prefix",
                {**defaults, "origin": "customer"},
            ),
            "zip_prefixes",
        )

    @cached_property
    def zip_coordinates(self) -> DataFrame:
        """zip -> (lat, lng); at most 100,000 rows, so broadcast."""
        return F.broadcast(
            self.zip_prefixes.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        )

    @cached_property
    def products(self) -> DataFrame:
        """Products with 'unknown' for a missing category and 0 for missing numbers."""
        return fill_defaults(
            self.raw("products"),
            {"product_category_name": UNKNOWN_CATEGORY, **{c: 0 for c in PRODUCT_NUMBERS}},
        )

    @cached_property
    def category_translation(self) -> DataFrame:
        """The category dictionary plus an 'unknown' translation for every
        product category it lacks; ``added`` marks those."""
        names = self.raw("category_names").withColumn("added", F.lit(False))
        return backfill_parents(
            names, "product_category_name", self.products, "product_category_name",
            {"product_category_name_english": UNKNOWN_CATEGORY, "added": True},
        )

    def distinct_of_orders(self, name: str) -> DataFrame:
        """An extract without repeats, dealt out by order: joins and groups by
        order find its rows in place and need not shuffle them again."""
        return self.raw(name).repartition("order_id").distinct()

    @cached_property
    def reviews(self) -> DataFrame:
        """Distinct review rows with placeholder words for missing text."""
        return fill_defaults(
            self.distinct_of_orders("order_reviews"),
            {"review_comment_title": "no_title", "review_comment_message": "no_message"},
        )

    @cached_property
    def items(self) -> DataFrame:
        return self.distinct_of_orders("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.distinct_of_orders("order_payments")

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw("customer_accounts").drop("customer_unique_id")

    def orders_imputed_from(self, current: DataFrame) -> DataFrame:
        return impute_order_dates(current)

    @cached_property
    def orders_imputed(self) -> DataFrame:
        return impute_order_dates(self.current_orders)

    @cached_property
    def order_time_parts(self) -> DataFrame:
        """One row per order and milestone role: date, time, date and time keys."""
        roles = F.array(
            *[
                F.struct(F.lit(role).alias("role"), F.col(ROLE_COLUMNS[role]).alias("ts"))
                for role in ROLES
            ]
        )
        exploded = self.orders_imputed.select("order_id", F.explode(roles).alias("r"))
        ts = F.col("r.ts")
        return exploded.select(
            "order_id",
            F.col("r.role").alias("role"),
            F.to_date(ts).alias("role_date"),
            cal.clock_text(ts).alias("role_time"),
            role_date_key(ts).alias("date_key"),
            cal.time_key(ts).alias("time_key"),
        )

    # ---- calendar and clock --------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar_plan.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_time(self) -> DataFrame:
        return calendar_plan.dim_time(self.spark)

    @cached_property
    def date_keys(self) -> DataFrame:
        """Calendar keys only, for broadcast lookups."""
        return F.broadcast(self.dim_date.select(F.col("Date_SK").alias("_dk")))

    # ---- dimensions -------------------------------------------------------
    def _keyed(self, rows: DataFrame, business_keys: list[str], key_name: str, table: str) -> DataFrame:
        """``rows`` with surrogate keys, those of the published ``table`` kept."""
        if self.store is None or not self.store.has(table):
            return assign_surrogate_keys(rows, business_keys, key_name)
        return extend_surrogate_keys(rows, self.store.read(table), business_keys, key_name)

    @cached_property
    def dim_product(self) -> DataFrame:
        # The dictionary is fixed, but untranslated product categories add rows,
        # so the join is left to Spark's measured-size check.
        translation = self.category_translation.select("product_category_name", "product_category_name_english")
        rows = self.products.join(translation, "product_category_name", "left").select(
            F.col("product_id").alias("productID_BK"), "product_category_name", "product_category_name_english"
        )
        return conform_schema(self._keyed(rows, ["productID_BK"], "productID_SK", "Dim_product"), DIM_PRODUCT)

    @cached_property
    def dim_seller(self) -> DataFrame:
        coords = self.zip_coordinates.select(
            F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
            F.col("geolocation_lat").alias("seller_geolocation_lat"),
            F.col("geolocation_lng").alias("seller_geolocation_lng"),
        )
        rows = self.raw("sellers").join(coords, "seller_zip_code_prefix", "left").withColumnRenamed(
            "seller_id", "sellerID_BK"
        )
        return conform_schema(self._keyed(rows, ["sellerID_BK"], "sellerID_SK", "Dim_seller"), DIM_SELLER)

    @cached_property
    def dim_order_payments(self) -> DataFrame:
        rows = self.payments.select(
            F.col("order_id").alias("orderID_BK"), "payment_sequential", "payment_type", "payment_installments"
        ).dropDuplicates(["orderID_BK", "payment_sequential"])
        keyed = self._keyed(rows, ["orderID_BK", "payment_sequential"], "paymentID_SK", "Dim_order_payments")
        return conform_schema(keyed, DIM_ORDER_PAYMENTS)

    def customer_attributes(self, rows: DataFrame) -> DataFrame:
        """Customer rows with the coordinates of their zip prefix."""
        coords = self.zip_coordinates.select(
            F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
            F.col("geolocation_lat").alias("customer_geolocation_lat"),
            F.col("geolocation_lng").alias("customer_geolocation_lng"),
        )
        return rows.join(coords, "customer_zip_code_prefix", "left").withColumnRenamed("customer_id", "customerID_BK")

    def first_versions(self) -> DataFrame:
        """The first version of each customer account, not keyed yet."""
        return self.customer_attributes(self.customers).withColumns(
            {
                "start_date": F.lit(self.customer_as_of).cast("timestamp_ntz"),
                "end_date": F.lit(None).cast("timestamp_ntz"),
                "is_current": F.lit(1),
            }
        )

    @cached_property
    def dim_customer_initial(self) -> DataFrame:
        return conform_schema(assign_surrogate_keys(self.first_versions(), ["customerID_BK"], "customerID_SK"), DIM_CUSTOMER)

    @cached_property
    def customer_updates(self) -> DataFrame:
        """Distinct rows of the later customer extracts, with coordinates."""
        return self.customer_attributes(self.raw("customer_updates").distinct())

    @cached_property
    def customer_history(self) -> DataFrame:
        """The type 2 customer dimension after every later extract. A published
        one is carried on: accounts it lacks are added and only extracts after
        the last applied one change it."""
        updates = self.customer_updates
        if self.store is None or not self.store.has("Dim_customer"):
            dim = self.dim_customer_initial
        else:
            published = self.store.read("Dim_customer", DIM_CUSTOMER)
            last = published.agg(F.max("customerID_SK")).first()[0] or 0
            added = self.first_versions().join(published, "customerID_BK", "left_anti")
            keyed = assign_surrogate_keys(added, ["customerID_BK"], "customerID_SK", start=int(last) + 1)
            dim = published.unionByName(conform_schema(keyed, DIM_CUSTOMER))
            applied = self.store.state().get("customer_extract")
            if applied:
                updates = updates.where(F.col("extracted_at") > F.lit(dt.datetime.fromisoformat(applied)))
                if updates.isEmpty():
                    return dim
        merged = apply_history(dim, updates, CUSTOMER_HISTORY, "extracted_at")
        return conform_schema(merged, DIM_CUSTOMER)

    @cached_property
    def customer_changes(self) -> DataFrame:
        return classify_changes(self.dim_customer_initial, self.customer_updates, CUSTOMER_HISTORY, "extracted_at")

    @cached_property
    def current_customer_keys(self) -> DataFrame:
        return self.customer_history.where(F.col("is_current") == 1).select(
            F.col("customerID_BK").alias("customer_id"), F.col("customerID_SK").alias("customerID_FK")
        )

    # ---- facts ------------------------------------------------------------
    def hot_keys(self, key: str) -> list:
        """Customer, seller or product ids frequent enough to unbalance a
        join (one job for all three, at most 100 ids each)."""
        if not self._hot:
            self._hot.update(
                frequent_key_lists(
                    {
                        "customer_id": (self.raw("order_headers"), "customer_id"),
                        "seller_id": (self.raw("order_items"), "seller_id"),
                        "product_id": (self.raw("order_items"), "product_id"),
                    }
                )
            )
        return self._hot[key]

    def keyed_items(self, items: DataFrame) -> DataFrame:
        """Distinct order items with the keys of their seller and product, dealt
        out by order. Ids stay only where no key was found: short keys travel to
        the orders in place of long texts."""
        sellers = self.dim_seller.select(F.col("sellerID_BK").alias("seller_id"), F.col("sellerID_SK").alias("sellerID_FK"))
        products = self.dim_product.select(F.col("productID_BK").alias("product_id"), F.col("productID_SK").alias("productID_FK"))
        # One seller or product may carry a large share of the items: they are
        # spread over several tasks.
        keyed = salted_join(items, sellers, "seller_id", self.hot_keys("seller_id"))
        keyed = salted_join(keyed, products, "product_id", self.hot_keys("product_id"))
        unknown = {
            "seller_id": F.when(F.col("sellerID_FK").isNull(), F.col("seller_id")),
            "product_id": F.when(F.col("productID_FK").isNull(), F.col("product_id")),
        }
        return keyed.withColumns(unknown).repartition("order_id").distinct()

    def order_lines(
        self,
        orders_imputed: DataFrame,
        all_payments: bool = False,
        items: DataFrame | None = None,
        carried: list[str] = (),
    ) -> DataFrame:
        """Order items joined to their imputed order, with every lookup
        resolved and ``reason`` naming the first miss (NULL when all hit).
        ``items`` may restrict the items considered (default: all); repeats
        count once. Columns of the orders in ``carried`` are kept."""
        lines = orders_imputed.join(self.keyed_items(self.raw("order_items") if items is None else items), "order_id", "inner")
        if all_payments:
            pay = self.dim_order_payments.select(
                F.col("orderID_BK").alias("order_id"), "payment_sequential", F.col("paymentID_SK").alias("paymentID_FK")
            )
        else:
            pay = self.dim_order_payments.groupBy(F.col("orderID_BK").alias("order_id")).agg(
                F.min_by("paymentID_SK", "payment_sequential").alias("paymentID_FK")
            )
        lines = lines.join(pay, "order_id", "left")
        # One account may carry a large share of the items, too.
        lines = salted_join(lines, self.current_customer_keys, "customer_id", self.hot_keys("customer_id"))
        date_miss = F.lit(False)
        for role in ROLES:
            ts = F.col(ROLE_COLUMNS[role])
            lines = lines.withColumn(f"{role}_date_FK", role_date_key(ts)).withColumn(
                f"{role}_time_FK", cal.time_key(ts)
            )
            found = self.date_keys.withColumn(f"_{role}_found", F.lit(True)).withColumnRenamed(
                "_dk", f"{role}_date_FK"
            )
            lines = lines.join(found, f"{role}_date_FK", "left")
            date_miss = date_miss | F.col(f"_{role}_found").isNull()
        reason = (
            F.when(F.col("customerID_FK").isNull(), F.lit("customer"))
            .when(F.col("sellerID_FK").isNull(), F.lit("seller"))
            .when(F.col("productID_FK").isNull(), F.lit("product"))
            .when(F.col("paymentID_FK").isNull(), F.lit("payment"))
            .when(date_miss, F.lit("date"))
        )
        return lines.withColumn("reason", reason).select(
            F.col("order_id").alias("orderID_BK"),
            F.col("order_item_id").alias("order_item_BK"),
            *(["payment_sequential"] if all_payments else []),
            "customerID_FK",
            "sellerID_FK",
            "productID_FK",
            "paymentID_FK",
            *[f"{role}_{kind}_FK" for role in ROLES for kind in ("date", "time")],
            "price",
            "freight_value",
            "order_status",
            F.col("order_purchase_timestamp").alias("_purchase_ts"),
            "reason",
            *carried,
        )

    def numbered_lines(self, lines: DataFrame, extra_order: list[str] = ()) -> DataFrame:
        """Order lines written once in order of their item, those without a miss
        numbered: the fact, its rejects and the watermark all read them."""
        return with_positions(lines, ["orderID_BK", "order_item_BK", *extra_order], "_position", among=F.col("reason").isNull())

    def key_fact(self, numbered: DataFrame, schema, start: int = 1) -> DataFrame:
        """The fact's rows among ``numbered_lines``, with keys from ``start`` on."""
        loaded = numbered.where(F.col("reason").isNull())
        return conform_schema(loaded.withColumn("order_item_SK", F.col("_position") + F.lit(start)), schema)

    @cached_property
    def lines(self) -> DataFrame:
        # From the extracts: items meet each order where its latest extract is found.
        orders = self.current_orders_from(self.raw("order_headers"))
        return self.numbered_lines(self.order_lines(self.orders_imputed_from(orders)))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.key_fact(self.lines, FACT_ORDERS)

    @cached_property
    def fact_orders_rejects(self) -> DataFrame:
        return self.lines.where(F.col("reason").isNotNull()).select("orderID_BK", "order_item_BK", "reason")

    @cached_property
    def fact_orders_all_payments(self) -> DataFrame:
        orders = self.current_orders_from(self.raw("order_headers"))
        lines = self.order_lines(self.orders_imputed_from(orders), all_payments=True)
        return self.key_fact(self.numbered_lines(lines, ["payment_sequential"]), FACT_ORDERS_ALL_PAYMENTS)

    def review_rows(self, reviews: DataFrame, orders: DataFrame | None = None) -> DataFrame:
        """Rows of the review fact for some reviews, not keyed yet. ``orders`` may
        restrict the current orders searched (default: all)."""
        reviews = reviews.select("review_id", "order_id", "review_score", "review_creation_date")
        # Dealt out by order first, as the join with the orders needs it.
        reviews = reviews.repartition("order_id").dropDuplicates(["review_id", "order_id"])
        if orders is None:
            orders = self.current_orders_from(self.raw("order_headers").select("order_id", "customer_id", "extracted_at"))
        order_customer = orders.select("order_id", "customer_id")
        ts = F.col("review_creation_date")
        return (
            salted_join(
                reviews.join(order_customer, "order_id", "left"),
                self.current_customer_keys,
                "customer_id",
                self.hot_keys("customer_id"),
            )
            .withColumn("_dk", cal.date_key(ts))
            .join(self.date_keys.withColumn("_found", F.lit(True)), "_dk", "left")
            .select(
                F.col("review_id").alias("reviewID_BK"),
                F.col("order_id").alias("orderID_BK"),
                "customerID_FK",
                F.when(F.col("_found"), F.col("_dk")).alias("review_date_FK"),
                cal.time_key(ts).alias("review_time_FK"),
                "review_score",
            )
        )

    def key_reviews(self, rows: DataFrame, start: int = 1) -> DataFrame:
        keyed = assign_surrogate_keys(rows, ["reviewID_BK", "orderID_BK"], "reviewID_SK", start=start)
        return conform_schema(keyed, FACT_REVIEWS)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self.key_reviews(self.review_rows(self.raw("order_reviews")))


class PublishedWarehouse:
    """The star schema as of its latest run, read-only: later runs do not show,
    so all tables fit together.

    Reports and cubes accept it in place of a ``Marketplace`` so they read
    the published tables instead of rebuilding them; its facts keep their
    year and month partition columns, so a sliced report reads only the
    selected partitions.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store = TableStore(spark, store_dir, as_of=TableStore(spark, store_dir).next_run_id() - 1)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.store.read("Dim_Date")

    @cached_property
    def dim_time(self) -> DataFrame:
        return self.store.read("Dim_Time")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.store.read("Dim_product")

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self.store.read("Dim_seller")

    @cached_property
    def dim_order_payments(self) -> DataFrame:
        return self.store.read("Dim_order_payments")

    @cached_property
    def customer_history(self) -> DataFrame:
        return self.store.read("Dim_customer")

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.store.read("Fact_orders")

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self.store.read("Fact_reviews")


Published = str | PublishedWarehouse | None
"""The folder of a published warehouse, or the warehouse already opened."""


def star_source(spark: SparkSession, data_dir: str, warehouse_dir: Published = None):
    """The published warehouse under ``warehouse_dir`` when given, else the
    model built from the extracts in ``data_dir``."""
    if isinstance(warehouse_dir, PublishedWarehouse):
        return warehouse_dir
    return PublishedWarehouse(spark, warehouse_dir) if warehouse_dir else Marketplace.of(spark, data_dir)
