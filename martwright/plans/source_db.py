"""Jobs of the source model: ingest, profile, check, clean and build the nine
keyed source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.geo import haversine_km
from martwright.functions.text import city_normal
from martwright.operators import integrity, profiling
from martwright.operators.cleaning import latest_per_key
from martwright.operators.keys import materialize
from martwright.plans.model import Marketplace
from martwright.session import new_scratch_path
from martwright.sources.extracts import read_csv
from martwright.sources.schemas import RAW_EXTRACTS, RAW_PRIMARY_KEYS, RAW_RELATIONS
from martwright.sources.store import TableStore

SOURCE_TABLES = [
    "customers",
    "geolocation",
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
]


def _store(spark: SparkSession, store_dir: str | None, label: str) -> TableStore:
    return TableStore(spark, store_dir or new_scratch_path(spark, label))


def ingest_raw_extracts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Read the ten raw extracts under their declared schemas (a mismatch
    fails the run), store them as typed source tables, and count rows and
    exact repeats of what was stored."""
    mp = Marketplace.of(spark, data_dir)
    store = _store(spark, store_dir, "raw")
    store.publish(mp.raw_tables())
    counts = [profiling.repeat_counts(store.read(name, schema), name) for name, schema in RAW_EXTRACTS.items()]
    return profiling.union_all(counts)


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, exact distinct count and NULL count of every raw column."""
    mp = Marketplace.of(spark, data_dir)
    return profiling.union_all([profiling.profile_keys(mp.raw(n), n) for n in RAW_EXTRACTS])


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every raw column."""
    mp = Marketplace.of(spark, data_dir)
    return profiling.union_all([profiling.profile_nulls(mp.raw(n), n) for n in RAW_EXTRACTS])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values of the raw extracts that repeat or have a NULL part."""
    mp = Marketplace.of(spark, data_dir)
    return profiling.union_all(
        [integrity.check_primary_key(mp.raw(t), keys, t) for t, keys in RAW_PRIMARY_KEYS.items()]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values of the raw extracts with no parent row, per relation."""
    mp = Marketplace.of(spark, data_dir)
    return profiling.union_all(
        [
            integrity.check_foreign_key(mp.raw(child), ccol, mp.raw(parent), pcol, name)
            for name, (child, ccol, parent, pcol) in RAW_RELATIONS.items()
        ]
    )


def _rules(table: str) -> list[tuple[str, str, object]]:
    """Warehouse column rules for the raw order extracts: (column, rule, violation)."""
    c = F.col
    not_null = {
        "order_headers": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"],
        "order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
        "order_payments": ["order_id", "payment_sequential"],
        "order_reviews": ["review_id", "order_id"],
    }[table]
    rules = [(col, "not_null", c(col).isNull()) for col in not_null]
    small = {
        "order_items": ["order_item_id"],
        "order_payments": ["payment_sequential", "payment_installments"],
        "order_reviews": ["review_score"],
    }.get(table, [])
    rules += [(col, "range_0_255", ~c(col).between(0, 255)) for col in small]
    if table == "order_reviews":
        rules.append(("review_score", "score_1_5", ~c("review_score").between(1, 5)))
    non_negative = {"order_items": ["price", "freight_value"], "order_payments": ["payment_value"]}.get(table, [])
    rules += [(col, "non_negative", c(col) < 0) for col in non_negative]
    if table == "order_payments":
        rules.append(("payment_installments", "positive", c("payment_installments") <= 0))
    # A NULL value breaks only not_null: comparisons with NULL count as no violation.
    return [(col, rule, F.coalesce(pred, F.lit(False))) for col, rule, pred in rules]


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, range and sign violations per column of the raw order extracts."""
    mp = Marketplace.of(spark, data_dir)
    tables = ["order_headers", "order_items", "order_payments", "order_reviews"]
    return profiling.union_all([integrity.count_violations(mp.raw(t), t, _rules(t)) for t in tables])


def current_orders(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """One row per order: the latest extract replaces earlier ones.

    The orders table of the store is upserted: the extracts' latest rows are
    appended and readers keep each order's latest row, so repeating the
    upsert, or upserting older extracts, changes nothing.
    """
    store = _store(spark, store_dir, "orders")
    current = (Marketplace(spark, data_dir) if store_dir else Marketplace.of(spark, data_dir)).current_orders
    store.publish({"orders": current}, mode="append" if store.has("orders") else "replace")
    return latest_per_key(store.read("orders"), ["order_id"], "extracted_at")


def dedupe_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zip prefix with mean coordinates and the greatest city and state."""
    return Marketplace.of(spark, data_dir).geolocation


def impute_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders with missing milestone times filled by status rules."""
    return Marketplace.of(spark, data_dir).orders_imputed.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def fill_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews with 'no_title' and 'no_message' for missing text."""
    return Marketplace.of(spark, data_dir).reviews


def fill_product_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with category 'unknown' and 0 for missing numbers."""
    return Marketplace.of(spark, data_dir).products


def backfill_zip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated map points plus placeholder rows for unmatched seller and customer zips."""
    return Marketplace.of(spark, data_dir).zip_prefixes


def backfill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dictionary plus 'unknown' translations for missing categories."""
    return Marketplace.of(spark, data_dir).category_translation


def order_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's five imputed milestones as date, clock time and keys."""
    return Marketplace.of(spark, data_dir).order_time_parts


def source_tables(mp: Marketplace) -> dict[str, DataFrame]:
    """The nine source tables before quarantine."""
    return {
        "customers": mp.customers,
        "geolocation": mp.zip_prefixes.drop("origin"),
        "orders": mp.current_orders,
        "order_items": mp.items,
        "order_payments": mp.payments,
        "order_reviews": mp.reviews,
        "products": mp.products,
        "sellers": mp.raw("sellers"),
        "category_translation": mp.category_translation.drop("added"),
    }


def quarantine(tables: dict[str, DataFrame], items: DataFrame | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split off rows that still break a foreign key after repair.

    In order: orders whose customer is unknown; items whose order was not kept
    or whose product or seller is missing; payments and reviews whose order
    was not kept. Returns the kept tables and the quarantined rows (table,
    reason and the row as JSON). ``items`` may be the order items with their
    repeats, of which ids are read without dropping repeats of whole rows first.
    """
    kept = dict(tables)
    bad: list[DataFrame] = []

    def split(table: str, df: DataFrame, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
        keys = SOURCE_KEYS[table]
        marked = df.withColumn("_reason", F.lit(None).cast("string"))
        for col, parent, name in checks:
            known = parent.select(col).distinct()
            if col == "order_id":
                # Rows are dealt out by order and meet their orders in place.
                marked = marked.join(known.withColumn("_known", F.lit(True)), col, "left")
                broken = F.col("_known").isNull()
            else:
                # Ids without a parent are few or none: they travel to the rows,
                # not the rows to the parents.
                ids = (items if table == "order_items" and items is not None else df).select(col).where(F.col(col).isNotNull())
                missing = materialize(ids.distinct().join(known, col, "left_anti"), f"missing-{name}")
                marked = marked.join(missing.withColumn("_missing", F.lit(True)), col, "left")
                broken = F.col("_missing").isNotNull() | F.col(col).isNull()
            marked = marked.select(*df.columns, F.coalesce("_reason", F.when(broken, F.lit(name))).alias("_reason"))
        # Written once: the kept and the quarantined rows are both read from it.
        marked = materialize(marked, f"checked-{table}")
        bad.append(
            marked.where(F.col("_reason").isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.col("_reason").alias("reason"),
                F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias("row_key"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
        return marked.where(F.col("_reason").isNull()).select(*df.columns)

    kept["orders"] = split("orders", tables["orders"], [("customer_id", tables["customers"].select("customer_id"), "customer")])
    order_ids = kept["orders"].select("order_id")
    kept["order_items"] = split(
        "order_items",
        tables["order_items"],
        [
            ("order_id", order_ids, "order"),
            ("product_id", tables["products"].select("product_id"), "product"),
            ("seller_id", tables["sellers"].select("seller_id"), "seller"),
        ],
    )
    kept["order_payments"] = split("order_payments", tables["order_payments"], [("order_id", order_ids, "order")])
    kept["order_reviews"] = split("order_reviews", tables["order_reviews"], [("order_id", order_ids, "order")])
    return kept, profiling.union_all(bad)


SOURCE_KEYS = {
    "customers": ["customer_id"],
    "geolocation": ["geolocation_zip_code_prefix"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["order_id", "review_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
}
SOURCE_RELATIONS = [
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
]


def source_checks(written: dict[str, DataFrame]) -> list[DataFrame]:
    """Primary and foreign key checks over the written source tables."""
    # Whether a key repeats shows in the key columns alone.
    checks = [integrity.check_primary_key(written[t].select(*keys), keys, t) for t, keys in SOURCE_KEYS.items()]
    checks += [
        integrity.check_foreign_key(written[c], cc, written[p], pc, f"{c}.{cc}")
        for c, cc, p, pc in SOURCE_RELATIONS
    ]
    return checks


def build_source_database(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build, quarantine, check and publish the nine keyed source tables.

    Returns, per table, the rows kept and quarantined, counted from what was
    published.
    """
    mp = Marketplace.of(spark, data_dir)
    store = _store(spark, store_dir, "source")
    kept, bad = quarantine(source_tables(mp), mp.raw("order_items"))
    store.publish_checked(
        {**kept, "quarantine": bad},
        lambda written: source_checks({t: written[t] for t in SOURCE_TABLES}),
    )
    published_bad = store.read("quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("q"))
    counts = profiling.union_all(
        [
            store.read(t).agg(F.count(F.lit(1)).cast("long").alias("rows_kept")).select(F.lit(t).alias("table_name"), "rows_kept")
            for t in SOURCE_TABLES
        ]
    )
    return counts.join(published_bad, "table_name", "left").select(
        "table_name", "rows_kept", F.coalesce(F.col("q"), F.lit(0)).cast("long").alias("rows_quarantined")
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows the build sets aside because a key still breaks after
    repair: table, the first failing relation and the row's key (the stored
    quarantine table also keeps each whole row as JSON)."""
    mp = Marketplace.of(spark, data_dir)
    _, bad = quarantine(source_tables(mp), mp.raw("order_items"))
    return bad.drop("row")


def order_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current order, the time each milestone step took, from the stored
    (not imputed) timestamps; negative gaps are kept."""
    o = Marketplace.of(spark, data_dir).current_orders

    def seconds(later: str, earlier: str):
        return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / 1e6

    return o.select(
        "order_id",
        "order_status",
        (seconds("order_approved_at", "order_purchase_timestamp") / 3600.0).alias("approval_hours"),
        (seconds("order_delivered_carrier_date", "order_approved_at") / 86400.0).alias("carrier_days"),
        (seconds("order_delivered_customer_date", "order_purchase_timestamp") / 86400.0).alias("delivery_days"),
        (seconds("order_estimated_delivery_date", "order_delivered_customer_date") / 86400.0).alias("estimate_gap_days"),
    )


def geo_outlier_points(spark: SparkSession, data_dir: str, max_km: float = 50.0) -> DataFrame:
    """Distinct map points farther than ``max_km`` from their prefix's mean
    location, with how often each occurs."""
    mp = Marketplace.of(spark, data_dir)
    centres = F.broadcast(
        mp.geolocation.select(
            "geolocation_zip_code_prefix", F.col("geolocation_lat").alias("_clat"), F.col("geolocation_lng").alias("_clng")
        )
    )
    points = mp.raw("geo_points")
    distinct_points = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("occurrences"))
    with_distance = distinct_points.join(centres, "geolocation_zip_code_prefix").withColumn(
        "distance_km", haversine_km(F.col("geolocation_lat"), F.col("geolocation_lng"), F.col("_clat"), F.col("_clng"))
    )
    return with_distance.where(F.col("distance_km") > max_km).select(*points.columns, "distance_km", "occurrences")


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and city normal form, the raw spellings and the rows using them.

    Rows are counted per raw spelling in the JVM first; only the distinct
    spellings pass through the normalizing UDF.
    """
    mp = Marketplace.of(spark, data_dir)
    sources = [("geo_points", "geolocation_city"), ("customer_accounts", "customer_city"), ("sellers", "seller_city")]
    spellings = profiling.union_all(
        [
            mp.raw(t).groupBy(F.col(c).alias("raw_city")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(t).alias("source"), "raw_city", "n"
            )
            for t, c in sources
        ]
    )
    normal = spellings.withColumn("city_normal", city_normal(F.col("raw_city")))
    return normal.groupBy("source", "city_normal").agg(
        F.count("raw_city").cast("long").alias("variants"), F.sum("n").cast("long").alias("rows")
    )


CSV_EXTRACTS = [name for name in RAW_EXTRACTS if name != "customer_updates"]


def load_csv_extracts(spark: SparkSession, csv_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the nine source tables from the files ``<csv_dir>/<extract>.csv``
    (each may be a folder of files) and profile what was loaded.

    Nothing is created if one of the tables exists, or if a header or a row
    does not fit the declared schema."""
    store = _store(spark, store_dir, "csv-tables")
    store.create({name: read_csv(spark, f"{csv_dir}/{name}.csv", RAW_EXTRACTS[name]) for name in CSV_EXTRACTS})
    return profiling.union_all([profiling.profile_values(store.read(name), name) for name in CSV_EXTRACTS])
