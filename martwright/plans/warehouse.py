"""Warehouse jobs: dimensions, customer history, fact loads (full and
incremental), the load watermark, relation checks and the whole load run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.operators import integrity, profiling
from martwright.operators.keys import materialize
from martwright.operators.scd2 import apply_history
from martwright.plans import calendar as calendar_plan
from martwright.plans import source_db
from martwright.plans.column_rules import column_violations
from martwright.plans.model import CUSTOMER_HISTORY, DEFAULT_CUSTOMER_AS_OF, Marketplace, Published, star_source
from martwright.session import new_scratch_path
from martwright.sources.extracts import conform_schema
from martwright.sources.schemas import DIM_CUSTOMER, FACT_ORDERS, FACT_REVIEWS, ROLE_COLUMNS, ROLES, WAREHOUSE_TABLES
from martwright.sources.store import TableStore

FIRST_RUN_EXTRACTED_UNTIL = dt.datetime(2018, 7, 1)
FIRST_REVIEWS_UNTIL = dt.datetime(2018, 7, 1)


def _opened(
    spark: SparkSession, data_dir: str, store_dir: str | None, calendar: tuple[dt.date, dt.date] | None = None, **params
) -> tuple[TableStore, Marketplace]:
    """The store to publish to and the model to publish from. A given store
    gets a model of its own, which reads the extracts anew and keeps published
    keys and the stored calendar; a new scratch store shares the session's model."""
    if store_dir:
        calendar = calendar_range(TableStore(spark, store_dir), calendar)
    if calendar:
        params |= {"calendar_start": calendar[0], "calendar_end": calendar[1]}
    if store_dir:
        store = TableStore(spark, store_dir)
        return store, Marketplace(spark, data_dir, store=store, **params)
    return TableStore(spark, new_scratch_path(spark, "warehouse")), Marketplace.of(spark, data_dir, **params)


def stored_calendar(store: TableStore) -> tuple[dt.date, dt.date] | None:
    """The calendar range that the loads of a store use, if one is stored."""
    days = store.state().get("calendar")
    return tuple(map(dt.date.fromisoformat, days)) if days else None


def calendar_range(store: TableStore, wanted: tuple[dt.date, dt.date] | None = None) -> tuple[dt.date, dt.date] | None:
    """The range that a load into ``store`` uses: the stored one, since stored
    facts refer to its days, widened to the ``wanted`` one."""
    kept = stored_calendar(store)
    if kept and wanted:
        return min(kept[0], wanted[0]), max(kept[1], wanted[1])
    return kept or wanted


def calendar_state(mp: Marketplace) -> dict[str, list[str]]:
    """State that tells later loads which calendar range to use."""
    return {"calendar": [mp.calendar_start.isoformat(), mp.calendar_end.isoformat()]}


def _published(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as ``table`` and return what was written."""
    store.publish({table: df})
    return store.read(table)


def dim_product(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Product dimension: dense keys in product id order, category in the
    source language and in English."""
    store, mp = _opened(spark, data_dir, store_dir)
    return _published(store, "Dim_product", mp.dim_product)


def dim_seller(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Seller dimension with the coordinates of the seller's zip prefix."""
    store, mp = _opened(spark, data_dir, store_dir)
    return _published(store, "Dim_seller", mp.dim_seller)


def dim_order_payments(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Payment dimension: one keyed row per order and payment sequence."""
    store, mp = _opened(spark, data_dir, store_dir)
    return _published(store, "Dim_order_payments", mp.dim_order_payments)


def dim_customer_initial(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_CUSTOMER_AS_OF, store_dir: str | None = None
) -> DataFrame:
    """First load of the versioned customer dimension, every customer current
    from ``as_of``."""
    params = {} if as_of == DEFAULT_CUSTOMER_AS_OF else {"customer_as_of": as_of}
    store, mp = _opened(spark, data_dir, store_dir, **params)
    return _published(store, "Dim_customer", mp.dim_customer_initial)


def dim_date_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """The calendar dimension over ``[start, end)``, by default the usual range
    widened to the full years of all dates of the orders. It is published only
    if it agrees with an independent calendar and has the days of all stored
    facts; later loads into the store use its range."""
    store, mp = _opened(spark, data_dir, store_dir)
    dates = F.array(*[F.col(c).cast("date") for c in (*ROLE_COLUMNS.values(), "order_estimated_delivery_date")])
    days = F.explode(dates).alias("day")
    first, last = mp.raw("order_headers").select(days).agg(F.min("day"), F.max("day")).first()
    start = start or min(mp.calendar_start, dt.date(first.year, 1, 1) if first else mp.calendar_start)
    end = end or max(mp.calendar_end, dt.date(last.year + 1, 1, 1) if last else mp.calendar_end)
    store.publish_checked(
        {"Dim_Date": calendar_plan.dim_date(spark, start, end)},
        lambda written: [calendar_plan.calendar_differences(written["Dim_Date"], start, end), *_days_out_of(store, start, end)],
        state={"calendar": [start.isoformat(), end.isoformat()]},
    )
    return store.read("Dim_Date")


def _days_out_of(store: TableStore, start: dt.date, end: dt.date) -> list[DataFrame]:
    """Date keys of the stored facts that a calendar of this range would lack."""
    found = []
    for table, columns in (("Fact_orders", [f"{role}_date_FK" for role in ROLES]), ("Fact_reviews", ["review_date_FK"])):
        if store.has(table):
            key, bounds = F.col("key"), [int(day.strftime("%Y%m%d")) for day in (start, end)]
            keys = store.read(table).select(F.explode(F.array(*columns)).alias("key"))
            found.append(keys.where((key != calendar_plan.cal.UNKNOWN_DATE_KEY) & ((key < bounds[0]) | (key >= bounds[1]))))
    return found


def customer_history_scd2(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The customer dimension with type 2 history from every later extract.

    Extracts are applied and published one at a time, resuming after the last
    published one.
    """
    store, mp = _opened(spark, data_dir, store_dir)
    publish_customer_history(store, mp)
    return store.read("Dim_customer")


def publish_customer_history(store: TableStore, mp: Marketplace) -> None:
    """Apply pending customer extracts one by one, publishing the dimension and
    the last applied extract after each, so a stopped run resumes where it
    stopped and a repeated extract is never applied twice."""
    state = store.state()
    if not store.has("Dim_customer"):
        store.publish({"Dim_customer": mp.dim_customer_initial}, state={"customer_extract": None})
        state = store.state()
    applied = state.get("customer_extract")
    updates = mp.customer_updates
    pending = updates.select("extracted_at").distinct()
    if applied:
        pending = pending.where(F.col("extracted_at") > F.lit(dt.datetime.fromisoformat(applied)))
    # One small row per extract, never per customer.
    for (extract,) in sorted(pending.collect()):
        dim = store.read("Dim_customer", DIM_CUSTOMER)
        batch = updates.where(F.col("extracted_at") == F.lit(extract))
        merged = conform_schema(apply_history(dim, batch, CUSTOMER_HISTORY, "extracted_at"), DIM_CUSTOMER)
        store.publish({"Dim_customer": merged}, state={"customer_extract": extract.isoformat()})


def classify_customer_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer row of every later extract labelled new, changed or
    unchanged against the version current just before its extract."""
    changes = Marketplace.of(spark, data_dir).customer_changes
    return changes.select(F.col("customerID_BK").alias("customer_id"), "extracted_at", "change_type")


def dimensions(mp: Marketplace) -> dict[str, DataFrame]:
    """The dimensions whose keys the facts carry, as published with them."""
    return {
        "Dim_product": mp.dim_product,
        "Dim_seller": mp.dim_seller,
        "Dim_customer": mp.customer_history,
        "Dim_order_payments": mp.dim_order_payments,
    }


def last_extract(mp: Marketplace) -> dict[str, str]:
    """State that tells later runs which customer extracts are applied."""
    last = mp.raw("customer_updates").agg(F.max("extracted_at")).first()[0]
    return {"customer_extract": last.isoformat()} if last else {}


def fact_orders_full(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, calendar: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Full load of the order-item fact: fourteen resolved keys per item row,
    rows with a miss set aside as rejects.

    The fact (partitioned by purchase year and month), its rejects and the
    dimensions it refers to are written, the fourteen foreign keys are checked
    over the written rows, and the previous fact is replaced only when every
    check passes; the watermark is stored with them. ``calendar`` is the first
    and last day that orders may have.
    """
    store, mp = _opened(spark, data_dir, store_dir, calendar)
    dims = warehouse_dims(mp)

    def checks(written):
        return [orphans(order_relations(written["Fact_orders"], written)).where(F.col("orphans") > 0)]

    mark = watermark_of(mp.lines).first()
    store.publish_checked(
        {"Fact_orders": mp.fact_orders.withColumns(fact_partition()), "Fact_orders_rejects": mp.fact_orders_rejects, **dims},
        checks,
        state={
            "watermark": mark["watermark"].isoformat() if mark["watermark"] else None,
            "max_order_item_SK": int(mp.fact_orders.agg(F.max("order_item_SK")).first()[0] or 0),
            "covered": _coverage([], mark["watermark"], mp.raw("order_headers")),
            **last_extract(mp),
            **calendar_state(mp),
        },
        partition_by={"Fact_orders": ["fact_year", "fact_month"]},
    )
    return store.read("Fact_orders").select(*FACT_ORDERS.fieldNames())


def fact_orders_rejects(spark: SparkSession, data_dir: str, calendar: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Joined order-item rows the full load could not key, with the first miss."""
    return _opened(spark, data_dir, None, calendar)[1].fact_orders_rejects


def fact_orders_all_payments(
    spark: SparkSession, data_dir: str, calendar: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """The order fact at item-by-payment grain."""
    return _opened(spark, data_dir, None, calendar)[1].fact_orders_all_payments


def fact_reviews_full(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, calendar: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Full load of the review fact with customer, date and time keys. It
    replaces the published review fact (partitioned by review year and month),
    the customer dimension and the calendar in one commit."""
    store, mp = _opened(spark, data_dir, store_dir, calendar)
    store.publish(
        {
            "Fact_reviews": mp.fact_reviews.withColumns(review_partition()),
            "Dim_customer": mp.customer_history,
            "Dim_Date": mp.dim_date,
            "Dim_Time": mp.dim_time,
        },
        state={**_review_state(mp.raw("order_reviews"), mp.fact_reviews), **last_extract(mp), **calendar_state(mp)},
        partition_by={"Fact_reviews": ["fact_year", "fact_month"]},
    )
    return store.read("Fact_reviews").select(*FACT_REVIEWS.fieldNames())


def _review_state(reviews: DataFrame, fact: DataFrame, last_key: int = 0) -> dict:
    """State that tells the next review load where to go on."""
    mark = reviews.agg(F.max("review_creation_date")).first()[0]
    key = fact.agg(F.max("reviewID_SK")).first()[0] or last_key
    return {"review_watermark": mark.isoformat() if mark else None, "max_reviewID_SK": int(key)}


def load_review_fact(store: TableStore, mp: Marketplace, reviews: DataFrame) -> int | None:
    """One review-fact load into ``store``: all ``reviews`` when no review
    watermark is stored, else only those created strictly after it.

    The batch, the customer dimension and the new watermark are checked and
    committed together, so a load that stops midway publishes nothing and its
    rerun neither loses nor duplicates rows. The order fact and its watermark
    are left alone. Returns the run id, or None when there was nothing to add.
    """
    state, days = store.state(), calendar_range(store) or (mp.calendar_start, mp.calendar_end)
    mark, last_key = state.get("review_watermark"), int(state.get("max_reviewID_SK", 0))
    if mark:
        reviews = reviews.where(F.col("review_creation_date") > F.lit(dt.datetime.fromisoformat(mark)))
        if reviews.isEmpty():
            return None
    mp = Marketplace(store.spark, mp.data_dir, *days, mp.customer_as_of, store=store)
    batch = mp.key_reviews(mp.review_rows(reviews), start=last_key + 1 if mark else 1)
    dims = {"Dim_customer": mp.customer_history}
    if not (store.has("Dim_Date") and store.has("Dim_Time")):
        dims |= {"Dim_Date": mp.dim_date, "Dim_Time": mp.dim_time}

    def checks(written: dict[str, DataFrame]) -> list[DataFrame]:
        known = {name: written[name] if name in written else store.read(name) for name in ("Dim_customer", "Dim_Date", "Dim_Time")}
        return [orphans(review_relations(written["Fact_reviews"], known)).where("orphans > 0")]

    return store.publish_checked(
        {"Fact_reviews": batch.withColumns(review_partition()), **dims},
        checks,
        state={**_review_state(reviews, batch, last_key), **last_extract(mp), **calendar_state(mp)},
        partition_by={"Fact_reviews": ["fact_year", "fact_month"]},
        modes={"Fact_reviews": "append" if mark else "replace"},
    )


def fact_reviews_incremental(
    spark: SparkSession, data_dir: str, first_run_until: dt.datetime = FIRST_REVIEWS_UNTIL, store_dir: str | None = None
) -> DataFrame:
    """Two review-fact loads into one store: the first over reviews created
    before ``first_run_until``, the second over all, adding only those created
    after the first one's watermark. Returns the rows the second load added."""
    mp = Marketplace.of(spark, data_dir)
    store = TableStore(spark, store_dir or new_scratch_path(spark, "reviews"))
    reviews = mp.raw("order_reviews")
    load_review_fact(store, mp, reviews.where(F.col("review_creation_date") < F.lit(first_run_until)))
    run_id = load_review_fact(store, mp, reviews)
    if run_id is None:
        return spark.createDataFrame([], FACT_REVIEWS)
    return spark.read.parquet(store.data_path("Fact_reviews", run_id)).select(*FACT_REVIEWS.fieldNames())


def watermark_of(lines: DataFrame) -> DataFrame:
    """One row: the latest purchase among loaded rows and their count."""
    loaded = lines.where(F.col("reason").isNull())
    return loaded.agg(
        F.max("_purchase_ts").alias("watermark"), F.count(F.lit(1)).cast("long").alias("fact_rows")
    )


def load_watermark(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, calendar: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """High-water mark of the full order fact: its latest loaded purchase time
    (NULL for an empty fact, meaning the next load is a full one), stored as
    the one-row table ``Watermark``. Without ``calendar``, the store's range
    holds."""
    if store_dir:
        calendar = calendar or stored_calendar(TableStore(spark, store_dir))
    store, mp = _opened(spark, data_dir, store_dir, calendar)
    return _published(store, "Watermark", watermark_of(mp.lines).coalesce(1))


def first_run_headers(mp: Marketplace, extracted_until: dt.datetime) -> DataFrame:
    return mp.raw("order_headers").where(F.col("extracted_at") <= F.lit(extracted_until))


def _coverage(covered: list, watermark: dt.datetime | None, headers: DataFrame) -> list[list[str]]:
    """State that tells which extracts the stored orders were built from: each
    load's watermark and latest extract, the earliest load first. Many loads in
    a row count as one that saw the first one's extracts only, which makes a
    later catch-up compare more orders, not fewer."""
    until = headers.agg(F.max("extracted_at")).first()[0]
    if watermark is None or until is None:
        return covered
    joined = covered if len(covered) < 100 else [[covered[-1][0], covered[0][1]]]
    return [*joined, [watermark.isoformat(), until.isoformat()]]


def load_order_fact(
    store: TableStore, mp: Marketplace, headers: DataFrame, calendar: tuple[dt.date, dt.date] | None = None
) -> int | None:
    """One order-fact load into ``store``: a full load when no watermark is
    stored, else only rows purchased strictly after it.

    The batch, its rejected rows, the dimensions and the new watermark are
    committed together, so a load that stops midway publishes nothing and its
    rerun neither loses nor duplicates rows. Published members keep their keys.
    An increment without orders publishes nothing at all. It keeps the calendar
    range of the load before, widened to ``calendar`` if that is given. Returns
    the run id, or None when there was nothing to add.
    """
    state = store.state()
    mark = state.get("watermark")
    kept = stored_calendar(store)
    start_day, end_day = calendar_range(store, calendar) or (mp.calendar_start, mp.calendar_end)
    mp = Marketplace(store.spark, mp.data_dir, start_day, end_day, mp.customer_as_of, store=store)
    if mark is None:
        orders = mp.current_orders_from(headers)
        items, start, mode = None, 1, "replace"
    else:
        mark = dt.datetime.fromisoformat(mark)
        later = F.col("order_purchase_timestamp") > F.lit(mark)
        # Orders with any extract after the mark (a filter the scan can use);
        # only their extracts are merged and re-checked against the mark.
        candidates = headers.where(later).select("order_id").distinct()
        recent = headers.join(candidates, "order_id", "left_semi")
        orders = materialize(mp.current_orders_from(recent).where(later), "increment")
        if orders.isEmpty():
            return None
        items = mp.raw("order_items").join(orders.select("order_id"), "order_id", "left_semi")
        start, mode = int(state.get("max_order_item_SK", 0)) + 1, "append"
    lines = mp.numbered_lines(mp.order_lines(mp.orders_imputed_from(orders), items=items))
    summary = watermark_of(lines).first()
    rejects = lines.where(F.col("reason").isNotNull()).select("orderID_BK", "order_item_BK", "reason")
    if summary["fact_rows"] == 0 and rejects.isEmpty():
        return None
    marks = [m for m in (mark, summary["watermark"]) if m is not None]
    dims = dimensions(mp) if kept == (start_day, end_day) and store.has("Dim_Date") and store.has("Dim_Time") else warehouse_dims(mp)
    run_id = store.next_run_id()
    batch = mp.key_fact(lines, FACT_ORDERS, start=start)
    paths = store.write_run(
        {"Fact_orders": batch.withColumns(fact_partition()), "Fact_orders_rejects": rejects, **dims},
        run_id,
        {"Fact_orders": ["fact_year", "fact_month"]},
    )
    store.commit(
        run_id,
        {name: ("replace" if name in dims else mode, path) for name, path in paths.items()},
        {
            "watermark": max(marks).isoformat() if marks else None,
            "max_order_item_SK": start - 1 + summary["fact_rows"],
            "covered": _coverage(state.get("covered", []) if mark else [], max(marks) if marks else None, headers),
            **last_extract(mp),
            **calendar_state(mp),
        },
    )
    return run_id


def review_partition() -> dict:
    """Year and month of the review date key (NULL for a date outside the calendar)."""
    key = F.col("review_date_FK")
    return {"fact_year": F.floor(key / 10000).cast("int"), "fact_month": (F.floor(key / 100) % 100).cast("int")}


def fact_partition() -> dict:
    """Year and month of the purchase date key, for partition pruning."""
    key = F.col("purchase_date_FK")
    return {"fact_year": F.floor(key / 10000).cast("int"), "fact_month": (F.floor(key / 100) % 100).cast("int")}


def fact_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run_extracted_until: dt.datetime = FIRST_RUN_EXTRACTED_UNTIL,
    store_dir: str | None = None,
    calendar: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Two order-fact loads into one store: the first over extracts up to
    ``first_run_extracted_until``, the second over all extracts, adding only
    rows purchased after the first run's watermark. Returns the rows the second
    run added, read back from the store."""
    mp = Marketplace.of(spark, data_dir)
    store = TableStore(spark, store_dir or new_scratch_path(spark, "incremental"))
    load_order_fact(store, mp, first_run_headers(mp, first_run_extracted_until), calendar)
    run_id = load_order_fact(store, mp, mp.raw("order_headers"), calendar)
    if run_id is None:
        return spark.createDataFrame([], FACT_ORDERS)
    path = store.data_path("Fact_orders", run_id)
    return spark.read.parquet(path).select(*FACT_ORDERS.fieldNames())


def incremental_missed_orders(
    spark: SparkSession, data_dir: str, first_run_extracted_until: dt.datetime = FIRST_RUN_EXTRACTED_UNTIL
) -> DataFrame:
    """Orders an increment never picks up: their current row arrived after the
    first run but they were purchased at or before its watermark. 'late' when
    no extract of the order existed at the first run, else 'changed'."""
    mp = Marketplace.of(spark, data_dir)
    cutoff = F.lit(first_run_extracted_until)
    first = first_run_headers(mp, first_run_extracted_until)
    mark = watermark_of(mp.order_lines(mp.orders_imputed_from(mp.current_orders_from(first)))).select("watermark")
    seen = first.select("order_id").distinct().withColumn("_seen", F.lit(True))
    current = mp.current_orders.where(F.col("extracted_at") > cutoff)
    return (
        current.crossJoin(F.broadcast(mark))
        .where(F.col("order_purchase_timestamp") <= F.col("watermark"))
        .join(seen, "order_id", "left")
        .select(
            "order_id",
            F.when(F.col("_seen").isNull(), F.lit("late")).otherwise(F.lit("changed")).alias("kind"),
            "order_purchase_timestamp",
            "extracted_at",
        )
    )


def order_relations(fact_orders: DataFrame, dims: dict[str, DataFrame]) -> list[tuple]:
    """The fourteen relations of the order fact: name, child, column, parent, key."""
    checks = [
        ("Fact_orders.customerID_FK", fact_orders, "customerID_FK", dims["Dim_customer"], "customerID_SK"),
        ("Fact_orders.sellerID_FK", fact_orders, "sellerID_FK", dims["Dim_seller"], "sellerID_SK"),
        ("Fact_orders.productID_FK", fact_orders, "productID_FK", dims["Dim_product"], "productID_SK"),
        ("Fact_orders.paymentID_FK", fact_orders, "paymentID_FK", dims["Dim_order_payments"], "paymentID_SK"),
    ]
    for role in ROLES:
        checks.append((f"Fact_orders.{role}_date_FK", fact_orders, f"{role}_date_FK", dims["Dim_Date"], "Date_SK"))
        checks.append((f"Fact_orders.{role}_time_FK", fact_orders, f"{role}_time_FK", dims["Dim_Time"], "Time_SK"))
    return checks


def review_relations(fact_reviews: DataFrame, dims: dict[str, DataFrame]) -> list[tuple]:
    """The three relations of the review fact."""
    return [
        ("Fact_reviews.customerID_FK", fact_reviews, "customerID_FK", dims["Dim_customer"], "customerID_SK"),
        ("Fact_reviews.review_date_FK", fact_reviews, "review_date_FK", dims["Dim_Date"], "Date_SK"),
        ("Fact_reviews.review_time_FK", fact_reviews, "review_time_FK", dims["Dim_Time"], "Time_SK"),
    ]


def orphans(relations: list[tuple]) -> DataFrame:
    return profiling.union_all(
        [integrity.orphan_counts(child, ccol, parent, pcol, name) for name, child, ccol, parent, pcol in relations]
    )


def warehouse_relations(mp: Marketplace, fact_orders: DataFrame, fact_reviews: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts for the seventeen relations of both facts."""
    return orphans(order_relations(fact_orders, dims) + review_relations(fact_reviews, dims))


def warehouse_dims(mp: Marketplace) -> dict[str, DataFrame]:
    return {"Dim_Date": mp.dim_date, "Dim_Time": mp.dim_time, **dimensions(mp)}


def check_warehouse_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan keys per warehouse relation of both facts (all 0 for a correct load)."""
    mp = Marketplace.of(spark, data_dir)
    return warehouse_relations(mp, mp.fact_orders, mp.fact_reviews, warehouse_dims(mp))


def check_warehouse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break a column rule of the eight warehouse tables: missing
    values, texts that are too long and small numbers out of range. A warehouse
    run refuses to publish while one is broken."""
    mp = Marketplace.of(spark, data_dir)
    return column_violations({**warehouse_dims(mp), "Fact_orders": mp.fact_orders, "Fact_reviews": mp.fact_reviews})


def input_fingerprint(mp: Marketplace) -> dict[str, list[int]]:
    """Row count and an order-independent content hash of every extract."""
    aggs = []
    for name, df in mp.raw_tables().items():
        aggs.append(
            df.agg(
                F.count(F.lit(1)).alias("n"),
                F.coalesce(F.sum(F.xxhash64(*df.columns) % F.lit(1 << 40)), F.lit(0)).alias("h"),
            ).select(F.lit(name).alias("t"), "n", "h")
        )
    return {r["t"]: [int(r["n"]), int(r["h"])] for r in profiling.union_all(aggs).collect()}


def publish_warehouse(store: TableStore, mp: Marketplace, sources: bool = True) -> None:
    """Publish all tables built from ``mp`` in one run, unless the store was last
    loaded from the same input. ``sources`` includes the source tables."""
    fingerprint = input_fingerprint(mp)
    if store.state().get("fingerprint") == fingerprint:
        return
    source = {}
    if sources:
        kept, bad = source_db.quarantine(source_db.source_tables(mp), mp.raw("order_items"))
        source = {**{f"source_{k}": v for k, v in kept.items()}, "source_quarantine": bad}
    dims = warehouse_dims(mp)
    fact_reviews = mp.fact_reviews
    watermark = watermark_of(mp.lines)
    outputs = {
        **source,
        **dims,
        "Fact_orders": mp.fact_orders.withColumns(fact_partition()),
        "Fact_orders_rejects": mp.fact_orders_rejects,
        "Fact_reviews": fact_reviews.withColumns(review_partition()),
        "Watermark": watermark,
    }

    def checks(written: dict[str, DataFrame]) -> list[DataFrame]:
        found = source_db.source_checks({t: written[f"source_{t}"] for t in source_db.SOURCE_TABLES}) if sources else []
        relations = warehouse_relations(mp, written["Fact_orders"], written["Fact_reviews"], {k: written[k] for k in dims})
        columns = column_violations({t: written[t] for t in WAREHOUSE_TABLES})
        return found + [relations.where(F.col("orphans") > 0), columns.where(F.col("violations") > 0)]

    mark = watermark.first()
    fact_max = mp.fact_orders.agg(F.max("order_item_SK")).first()[0] or 0
    state = {
        "fingerprint": fingerprint,
        "watermark": mark["watermark"].isoformat() if mark["watermark"] else None,
        "max_order_item_SK": int(fact_max),
        "covered": _coverage([], mark["watermark"], mp.raw("order_headers")),
        **_review_state(mp.raw("order_reviews"), fact_reviews),
        **last_extract(mp),
        **calendar_state(mp),
    }
    store.publish_checked(
        outputs,
        checks,
        state=state,
        partition_by={"Fact_orders": ["fact_year", "fact_month"], "Fact_reviews": ["fact_year", "fact_month"]},
    )


def warehouse_load_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, calendar: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Build the source tables, dimensions and facts and publish them in one run.

    Key checks over the written tables gate the publish; nothing becomes
    visible unless every table of the run is written and every check passes.
    A rerun over unchanged input (same content fingerprint) publishes nothing
    new. Returns the published row count of every table, read back.
    """
    store, mp = _opened(spark, data_dir, store_dir, calendar)
    publish_warehouse(store, mp)
    tables = ["Dim_Date", "Dim_Time", "Dim_product", "Dim_seller", "Dim_customer", "Dim_order_payments",
              "Fact_orders", "Fact_orders_rejects", "Fact_reviews", "Watermark"]
    counts = [
        store.read(t).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    return profiling.union_all(counts)


def customer_state_moves(spark: SparkSession, data_dir: str, warehouse_dir: Published = None) -> DataFrame:
    """Moves between consecutive versions of each customer in the history,
    counted per (from_state, to_state); same_zip counts moves keeping the zip."""
    hist = star_source(spark, data_dir, warehouse_dir).customer_history
    w = Window.partitionBy("customerID_BK").orderBy("start_date")
    pairs = hist.select(
        F.lag("customer_state").over(w).alias("from_state"),
        F.col("customer_state").alias("to_state"),
        F.lag("customer_zip_code_prefix").over(w).alias("_from_zip"),
        F.col("customer_zip_code_prefix").alias("_to_zip"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
    ).where(F.col("_has_prev").isNotNull())
    return pairs.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.count_if(F.col("_from_zip").eqNullSafe(F.col("_to_zip"))).cast("long").alias("same_zip"),
    )
