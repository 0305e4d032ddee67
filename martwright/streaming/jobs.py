"""Streaming jobs over the order, review and customer extract feeds.

Every job takes the folder of the static extracts (``data_dir``), an optional
feed path (default: the extract's own file there), a store folder for its
tables and checkpoint (default: a new folder under the shared checkpoint
folder) and ``max_files_per_trigger``. It processes what is available, stops,
and returns its table as readers see it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cleaning import latest_per_key
from martwright.operators.keys import materialize
from martwright.operators.scd2 import apply_history, rollback_history
from martwright.plans.model import CUSTOMER_HISTORY, Marketplace
from martwright.plans.warehouse import calendar_state, stored_calendar
from martwright.session import new_scratch_path
from martwright.sources.extracts import conform_schema, extract_path
from martwright.sources.schemas import DIM_CUSTOMER, FACT_ORDERS
from martwright.sources.store import TableStore
from martwright.streaming.feeds import event_time, extract_stream, wall_clock
from martwright.streaming.sinks import BatchCommitter, batch_rows, keyed_append, resolved, run_available

ORDER_KEY = ["order_id"]


def _setup(spark, data_dir, extract, store_dir, source_path, max_files, label):
    store = TableStore(spark, store_dir or new_scratch_path(spark, label))
    stream = extract_stream(spark, source_path or extract_path(data_dir, extract), extract, max_files)
    return store, stream


def _start(stream: DataFrame, committer: BatchCommitter, mode: str = "append"):
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(committer)
        .option("checkpointLocation", f"{committer.store.root}/_checkpoint/{committer.stream}")
    )


def _newer_orders(store: TableStore, df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """The batch's latest row per order where it is newer than the stored row,
    and the stored rows they replace (order_id plus stored columns)."""
    latest = latest_per_key(batch_rows(df), ORDER_KEY, "extracted_at")
    if not store.has(table):
        empty = latest.limit(0)
        return latest, empty
    # Only the batch's orders are resolved: the semi join runs before the
    # latest-row aggregation, so a batch reads the stored rows of its own keys.
    batch_keys = latest.select("order_id")
    stored = latest_per_key(store.read(table).join(batch_keys, "order_id", "left_semi"), ORDER_KEY, "extracted_at")
    old = stored.select("order_id", F.col("extracted_at").alias("_old_at"))
    newer = latest.join(old, "order_id", "left").where(
        F.col("_old_at").isNull() | (F.col("extracted_at") > F.col("_old_at"))
    ).drop("_old_at")
    replaced = stored.join(newer.select("order_id"), "order_id", "left_semi")
    return newer, replaced


def stream_current_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Keep the orders table current from the order extract feed: a row
    replaces its order's stored row only when its extract is newer."""
    store, stream = _setup(spark, data_dir, "order_headers", store_dir, source_path, max_files_per_trigger, "stream-orders")

    def work(df, batch_id):
        return {"orders": keyed_append(store, "orders", batch_rows(df), ORDER_KEY, "extracted_at", batch_id, compact_every)}, {}

    run_available(_start(stream, BatchCommitter(store, "stream-orders", work)))
    return resolved(store, "orders", ORDER_KEY, "extracted_at")


def stream_daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count of orders per purchase day and current status.

    Each batch emits count changes: +1 under an order's new (day, status) and
    -1 under the one it leaves; the counts are the sums of all changes.
    """
    store, stream = _setup(spark, data_dir, "order_headers", store_dir, source_path, max_files_per_trigger, "stream-status")

    def counts_of(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status", F.lit(sign).alias("change")
        )

    def work(df, batch_id):
        newer, replaced = _newer_orders(store, df, "status_orders")
        changes = counts_of(newer, 1).unionByName(counts_of(replaced, -1))
        changes = changes.groupBy("purchase_date", "order_status").agg(F.sum("change").cast("long").alias("change"))
        return {"status_orders": ("append", newer), "status_changes": ("append", changes.where(F.col("change") != 0))}, {}

    run_available(_start(stream, BatchCommitter(store, "stream-status", work)))
    totals = store.read("status_changes").groupBy("purchase_date", "order_status").agg(
        F.sum("change").cast("long").alias("orders")
    )
    return totals.where(F.col("orders") > 0)


def stream_review_daily_scores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily review count and mean score; a (review, order) pair
    already seen is ignored, across batches and restarts (the stream's state
    store remembers seen pairs)."""
    store, stream = _setup(spark, data_dir, "order_reviews", store_dir, source_path, max_files_per_trigger, "stream-reviews")
    daily = (
        stream.dropDuplicates(["review_id", "order_id"])
        .groupBy(F.to_date("review_creation_date").alias("review_day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("reviews"),
            F.sum("review_score").cast("long").alias("score_sum"),
            F.count_if(F.col("review_score") <= 2).cast("long").alias("low_scores"),
        )
    )

    def work(df, batch_id):
        return {"daily": ("append", df.withColumn("_batch", F.lit(batch_id)))}, {}

    run_available(_start(daily, BatchCommitter(store, "stream-reviews", work), mode="update"))
    latest = resolved(store, "daily", ["review_day"], "_batch")
    return latest.select(
        "review_day", "reviews", "score_sum", (F.col("score_sum") / F.col("reviews")).alias("avg_score"), "low_scores"
    )


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply customer extracts to the type 2 customer dimension as they arrive.

    Rows are grouped by extract time, not by micro-batch: when a batch brings
    more rows of an extract already applied (an extract split over batches),
    the dimension is rolled back to before that extract and every staged row
    from it on is applied again, so each extract is applied once, whole, in
    extract order.
    """
    store, stream = _setup(
        spark, data_dir, "customer_updates", store_dir, source_path, max_files_per_trigger, "stream-customers"
    )
    mp = Marketplace.of(spark, data_dir)
    if not store.has("Dim_customer"):
        store.publish({"Dim_customer": mp.dim_customer_initial})

    def work(df, batch_id):
        rows = mp.customer_attributes(batch_rows(df))
        first, last = rows.agg(F.min("extracted_at"), F.max("extracted_at")).first()
        if first is None:
            return {}, {}
        applied = store.state().get("customer_extract")
        dim = store.read("Dim_customer", DIM_CUSTOMER)
        if applied and first <= dt.datetime.fromisoformat(applied):
            dim = rollback_history(dim, CUSTOMER_HISTORY, first)
            staged = store.read("staged_updates").where(F.col("extracted_at") >= F.lit(first))
            rows = staged.unionByName(rows).distinct()
        merged = conform_schema(apply_history(dim, rows, CUSTOMER_HISTORY, "extracted_at"), DIM_CUSTOMER)
        newest = max(last, dt.datetime.fromisoformat(applied)) if applied else last
        tables = {
            "Dim_customer": ("replace", merged),
            "staged_updates": ("append", mp.customer_attributes(batch_rows(df))),
        }
        return tables, {"customer_extract": newest.isoformat()}

    run_available(_start(stream, BatchCommitter(store, "stream-customers", work)))
    return store.read("Dim_customer", DIM_CUSTOMER)


def stream_hourly_purchases_with_watermark(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    delay: str = "3 days",
) -> DataFrame:
    """Orders purchased per hour, counted once per order, over the order feed
    with an event-time watermark on the purchase time: rows more than
    ``delay`` behind the latest purchase seen are dropped as too late, which
    bounds the state the stream keeps."""
    store, stream = _setup(spark, data_dir, "order_headers", store_dir, source_path, max_files_per_trigger, "stream-hourly")
    hourly = (
        stream.withColumn("_event", event_time(F.col("order_purchase_timestamp")))
        .withWatermark("_event", delay)
        .dropDuplicatesWithinWatermark(["order_id"])
        .groupBy(F.window("_event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("long").alias("purchases"))
        .select(wall_clock(F.col("w.start")).alias("hour_start"), wall_clock(F.col("w.end")).alias("hour_end"), "purchases")
    )

    def work(df, batch_id):
        return {"hourly": ("append", df.withColumn("_batch", F.lit(batch_id)))}, {}

    run_available(_start(hourly, BatchCommitter(store, "stream-hourly", work), mode="update"))
    return resolved(store, "hourly", ["hour_start"], "_batch").drop("_batch")


def stream_late_delivery_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per order delivered after its estimated date, from the first
    extract showing it; later extracts never alert the order again."""
    store, stream = _setup(spark, data_dir, "order_headers", store_dir, source_path, max_files_per_trigger, "stream-alerts")

    def work(df, batch_id):
        delivered = F.to_date("order_delivered_customer_date")
        estimated = F.to_date("order_estimated_delivery_date")
        late = batch_rows(df).where(F.col("order_delivered_customer_date").isNotNull() & (delivered > estimated))
        first = late.groupBy("order_id").agg(
            F.min_by(F.datediff(delivered, estimated), F.col("extracted_at")).cast("int").alias("days_late"),
            F.min("extracted_at").alias("first_seen"),
        )
        if store.has("alerts"):
            first = first.join(store.read("alerts").select("order_id"), "order_id", "left_anti")
        return {"alerts": ("append", first)}, {}

    run_available(_start(stream, BatchCommitter(store, "stream-alerts", work)))
    return store.read("alerts").select("order_id", "days_late", "first_seen")


def stream_order_fact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
    calendar: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Maintain the order-item fact from the order feed against the static
    items, payments and dimensions: each newer extract of an order replaces
    all of that order's fact (and reject) rows.

    Fact and reject rows carry the extract time they were built from;
    readers keep the rows built from each order's current extract. ``calendar``
    is the range of days that orders may have, by default the store's.
    """
    store, stream = _setup(spark, data_dir, "order_headers", store_dir, source_path, max_files_per_trigger, "stream-fact")
    days = calendar or stored_calendar(store)
    mp = Marketplace.of(spark, data_dir, **({"calendar_start": days[0], "calendar_end": days[1]} if days else {}))

    def work(df, batch_id):
        newer = materialize(_newer_orders(store, df, "fact_orders")[0], "newer-orders")
        # Only this batch's orders: items are cut to them by a semi join, which
        # Spark broadcasts when the batch's measured size allows.
        batch_items = mp.raw("order_items").join(newer.select("order_id"), "order_id", "left_semi")
        lines = mp.order_lines(mp.orders_imputed_from(newer), items=batch_items, carried=["extracted_at"])
        lines = mp.numbered_lines(lines.withColumnRenamed("extracted_at", "_version"))
        loaded = lines.where(F.col("reason").isNull())
        keyed = loaded.withColumn("order_item_SK", F.col("_position") + F.lit(batch_id * 10**12 + 1))
        fact = keyed.select(*FACT_ORDERS.fieldNames(), "_version")
        rejects = lines.where(F.col("reason").isNotNull()).select("orderID_BK", "order_item_BK", "reason", "_version")
        return {"fact_orders": ("append", newer), "fact_parts": ("append", fact), "reject_parts": ("append", rejects)}, calendar_state(mp)

    run_available(_start(stream, BatchCommitter(store, "stream-fact", work)))
    return current_parts(store, "fact_parts").select(*FACT_ORDERS.fieldNames()[1:])


def current_parts(store: TableStore, table: str) -> DataFrame:
    """Rows of a per-order table built from each order's current extract."""
    current = resolved(store, "fact_orders", ORDER_KEY, "extracted_at").select(
        F.col("order_id").alias("orderID_BK"), F.col("extracted_at").alias("_version")
    )
    return store.read(table).join(current, ["orderID_BK", "_version"], "left_semi")
