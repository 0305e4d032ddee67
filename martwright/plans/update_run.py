"""A later warehouse run: carry the published warehouse on to new extracts
without loading it again.

Only orders that may differ are rebuilt: those with a new extract, with rejected
items or with items that no fact has. Their rows are compared with the stored
ones, and only the months that hold a difference are written anew. The cubes
are summed from stored cells, of which the same months are replaced. Everything
is checked and committed in one step, so a run that stops midway leaves the
warehouse as it was and can simply start again. Source tables belong to the
source build and stay as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.changes import row_changes
from martwright.operators.keys import assign_surrogate_keys, materialize
from martwright.operators.profiling import union_all
from martwright.plans import cubes, stored_cubes, warehouse
from martwright.plans.column_rules import column_violations
from martwright.plans.model import Marketplace, PublishedWarehouse
from martwright.session import new_scratch_path
from martwright.sources.extracts import conform_schema
from martwright.sources.schemas import FACT_ORDERS, FACT_REVIEWS
from martwright.sources.store import TableStore, in_partitions

MONTH = ["fact_year", "fact_month"]
ITEM = ["orderID_BK", "order_item_BK"]


@dataclass(frozen=True)
class Fact:
    """What a fact and its cube are called and made of."""

    table: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    surrogate: str
    date: str
    cube: str

    @property
    def cells(self) -> str:
        return f"{self.cube}_cells"

    @property
    def counter(self) -> str:
        """The state that holds the greatest key given so far."""
        return f"max_{self.surrogate}"

    def month(self) -> dict:
        return warehouse.fact_partition() if self.table == "Fact_orders" else warehouse.review_partition()


ORDERS = Fact("Fact_orders", tuple(FACT_ORDERS.fieldNames()), tuple(ITEM), "order_item_SK", "purchase_date_FK", "Orders_cube")
REVIEWS = Fact("Fact_reviews", tuple(FACT_REVIEWS.fieldNames()), ("reviewID_BK", "orderID_BK"), "reviewID_SK", "review_date_FK", "Reviews_cube")
COMPARED = {
    "Dim_customer": (["customerID_BK", "start_date"], ["customerID_SK"]),
    "Fact_orders_rejects": (ITEM, []),
    "Orders_cube": (["level", *cubes.ORDER_ATTRIBUTES], []),
    "Reviews_cube": (["level", *cubes.REVIEW_ATTRIBUTES], []),
}
"""Key of each table that is compared as a whole, and what does not count."""


def _fact_changes(fact: Fact, before: DataFrame, after: DataFrame, customers: DataFrame) -> DataFrame:
    """Changed rows of a fact. Another version of the same customer is none."""
    sides = [df.select(*fact.columns) for df in (before, after)]
    changes = materialize(row_changes(*sides, fact.keys, ignore=[fact.surrogate]), "compared")
    # Only rows that differ in nothing else need to know whose version it is.
    others = [c for c in fact.columns if c not in (*fact.keys, fact.surrogate, "customerID_FK")]
    alike = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in others])
    moved = (F.col("action") == "update") & alike
    versions = changes.where(moved)
    for side in ("old", "new"):
        ids = customers.select(F.col("customerID_SK").alias(f"_{side}_key"), F.col("customerID_BK").alias(f"_{side}_id"))
        versions = versions.join(ids, F.col(f"{side}.customerID_FK") == F.col(f"_{side}_key"), "left")
    versions = versions.where(~F.col("_old_id").eqNullSafe(F.col("_new_id")))
    return changes.where(~moved).unionByName(versions.select(changes.columns))


def _corrected(store: TableStore, fact: Fact, orders: DataFrame, rebuilt: DataFrame, customers: DataFrame) -> tuple[DataFrame, list[dict], int]:
    """The months of a fact in which rows of ``orders`` differ from the
    ``rebuilt`` ones, as they are to be, the list of these months and the
    greatest key. Changed rows keep their key, new ones continue after it."""
    stored, last = store.read(fact.table), int(store.state().get(fact.counter) or 0)
    of_orders = stored.join(orders.select(F.col("order_id").alias("orderID_BK")), "orderID_BK", "left_semi")
    changes = materialize(_fact_changes(fact, of_orders, rebuilt, customers), "fact-changes")
    versions = F.filter(F.array("old", "new"), lambda row: row.isNotNull())
    dates = changes.select(F.explode(versions).alias("row")).select(f"row.{fact.date}")
    # At most one row for each month of the calendar.
    months = [row.asDict() for row in dates.select(*[c.alias(n) for n, c in fact.month().items()]).distinct().collect()]
    updated = changes.where("action = 'update'").select(*fact.keys, "new.*", F.col(f"old.{fact.surrogate}").alias("_key"))
    updated = updated.withColumn(fact.surrogate, F.col("_key")).select(*fact.columns)
    inserted = changes.where("action = 'insert'").select(*fact.keys, "new.*").drop(fact.surrogate)
    inserted = assign_surrogate_keys(inserted, list(fact.keys), fact.surrogate, start=last + 1).select(*fact.columns)
    greatest = inserted.agg(F.max(fact.surrogate)).first()[0] or last
    kept = stored.where(in_partitions(months)).join(changes.select(*fact.keys), list(fact.keys), "left_anti")
    rows = updated.unionByName(inserted).withColumns(fact.month())
    columns = [*fact.columns, *MONTH]
    return kept.select(*columns).unionByName(rows.select(*columns)), months, int(greatest)


def _orders_to_rebuild(store: TableStore, mp: Marketplace) -> DataFrame:
    """Ids of the orders whose stored items may be out of date."""
    covered = store.state().get("covered") or []
    headers = mp.raw("order_headers")
    if covered:
        headers = headers.where(F.col("extracted_at") > F.lit(dt.datetime.fromisoformat(min(until for _, until in covered))))
    rejects = store.read("Fact_orders_rejects").select(*ITEM)
    known = store.read("Fact_orders").select(*ITEM).unionByName(rejects)
    items = mp.raw("order_items").select(F.col("order_id").alias("orderID_BK"), F.col("order_item_id").alias("order_item_BK"))
    late = items.join(known, ITEM, "left_anti")
    found = union_all([headers.select("order_id"), *[df.select(F.col("orderID_BK").alias("order_id")) for df in (rejects, late)]])
    return materialize(found.distinct(), "orders-to-rebuild")


def _reviewed_orders(store: TableStore, mp: Marketplace, orders: DataFrame) -> DataFrame:
    """``orders`` and those with a review that the fact lacks or has without a
    customer."""
    stored = store.read("Fact_reviews")
    reviews = mp.raw("order_reviews").select(F.col("review_id").alias("reviewID_BK"), F.col("order_id").alias("orderID_BK"))
    new = reviews.join(stored.select(*REVIEWS.keys), list(REVIEWS.keys), "left_anti").select("orderID_BK")
    found = new.unionByName(stored.where("customerID_FK IS NULL").select("orderID_BK"))
    return materialize(orders.unionByName(found.select(F.col("orderID_BK").alias("order_id"))).distinct(), "reviewed-orders")


def _attributes_changed(store: TableStore, written: dict[str, DataFrame]) -> bool:
    """Whether a seller or product that facts refer to has another value in an
    attribute of the cube."""
    pairs = (("Dim_seller", "sellerID_SK", "seller_state"), ("Dim_product", "productID_SK", "product_category_name_english"))
    changes = [row_changes(store.read(t).select(k, c), written[t].select(k, c), [k]).where("action = 'update'") for t, k, c in pairs]
    return any(not df.isEmpty() for df in changes)


def _star(store: TableStore, written: dict[str, DataFrame]) -> PublishedWarehouse:
    """The published star schema with the tables of this run in their place."""
    star = PublishedWarehouse(store.spark, store.root)
    for name, table in written.items():
        if name.startswith(("Dim_", "Fact_")):
            attribute = "customer_history" if name == "Dim_customer" else name.lower()
            setattr(star, attribute, table)
    return star


def _merged(store: TableStore, table: str, written: dict[str, DataFrame], months: list[dict] | None) -> DataFrame:
    """A table as it will be once this run is published; ``months`` are those
    that the run replaces, None if it replaces all."""
    if table not in written:
        return store.read(table)
    return written[table] if months is None else store.read(table).where(~in_partitions(months)).unionByName(written[table])


def _cube_steps(store: TableStore, months: dict[str, list[dict] | None], modes: dict[str, str]) -> list:
    """Steps that derive the cells and then the cubes from the facts written.
    Cells replace the months of their fact, or all if there are none yet or an
    attribute has changed in the dimensions; ``months`` and ``modes`` take note."""
    make_cells = {ORDERS: lambda star: stored_cubes.cube_cells(cubes.order_star(star)), REVIEWS: lambda star: stored_cubes.review_cells(cubes.review_star(star))}
    make_cube = {ORDERS: stored_cubes.orders_cube_of, REVIEWS: stored_cubes.reviews_cube_of}

    def cells(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        made = {}
        for fact, make in make_cells.items():
            whole = not store.has(fact.cells) or fact is ORDERS and "Dim_seller" in written and _attributes_changed(store, written)
            rows = _merged(store, fact.table, written, months.get(fact.table)) if whole else written[fact.table]
            months[fact.cells] = None if whole else months[fact.table]
            modes[fact.cells] = "replace" if whole else "patch"
            made[fact.cells] = make(_star(store, {**written, fact.table: rows}))
        return made

    def sums(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {fact.cube: make(_merged(store, fact.cells, written, months[fact.cells])) for fact, make in make_cube.items()}

    return [cells, sums]


def store_cubes(store: TableStore) -> int:
    """Store the order and review cubes, and the cells that later runs carry on,
    beside the published facts."""
    steps = _cube_steps(store, {}, {})
    by_month = {fact.cells: MONTH for fact in (ORDERS, REVIEWS)}
    return store.publish_checked({}, lambda written: [], derived=steps, partition_by=by_month)


def update_warehouse(store: TableStore, data_dir: str) -> int | None:
    """Bring dimensions, facts, rejects, cubes and watermarks in ``store`` up to
    date with the extracts in ``data_dir``, in one commit.

    New and changed fact rows take the customer's current version, others keep
    theirs. The calendar stays. Returns the run id, or None if the extracts are
    those of the run before.
    """
    state, days = store.state(), warehouse.stored_calendar(store)
    mp = Marketplace(store.spark, data_dir, *(days or ()), store=store)
    fingerprint = warehouse.input_fingerprint(mp)
    if state.get("fingerprint") == fingerprint:
        return None
    headers, customers = mp.raw("order_headers"), mp.customer_history
    ids = _orders_to_rebuild(store, mp)
    orders = mp.current_orders_from(headers.join(ids, "order_id", "left_semi"))
    items = mp.raw("order_items").join(ids, "order_id", "left_semi")
    lines = materialize(mp.order_lines(mp.orders_imputed_from(orders), items=items), "rebuilt-lines")
    loaded = conform_schema(lines.where("reason IS NULL").withColumn("order_item_SK", F.lit(None)), FACT_ORDERS)
    rejects = lines.where("reason IS NOT NULL").select(*ITEM, "reason")
    others = store.read("Fact_orders_rejects").join(ids.select(F.col("order_id").alias("orderID_BK")), "orderID_BK", "left_anti")

    reviewed = _reviewed_orders(store, mp, ids)
    reviewed_orders = mp.current_orders_from(headers.join(reviewed, "order_id", "left_semi"))
    reviews = mp.review_rows(mp.raw("order_reviews").join(reviewed, "order_id", "left_semi"), reviewed_orders)
    reviews = conform_schema(reviews.withColumn("reviewID_SK", F.lit(None)), FACT_REVIEWS)

    months: dict[str, list[dict] | None] = {}
    modes = {fact.table: "patch" for fact in (ORDERS, REVIEWS)}
    fact_orders, months["Fact_orders"], last_item = _corrected(store, ORDERS, ids, loaded, customers)
    fact_reviews, months["Fact_reviews"], last_review = _corrected(store, REVIEWS, reviewed, reviews, customers)
    marks = [m for m in (state.get("watermark"), *[t.isoformat() for t in lines.where("reason IS NULL").agg(F.max("_purchase_ts")).first() if t]) if m]
    seen, reviewed_until = (df.agg(F.max(c)).first()[0] for df, c in ((headers, "extracted_at"), (mp.raw("order_reviews"), "review_creation_date")))
    mark = max(marks, key=dt.datetime.fromisoformat, default=None)

    def watermark(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        rows = _merged(store, "Fact_orders", written, months["Fact_orders"]).agg(F.count("*").alias("fact_rows"))
        last = F.lit(dt.datetime.fromisoformat(mark) if mark else None).cast("timestamp_ntz")
        return {"Watermark": rows.select(last.alias("watermark"), "fact_rows")}

    def checks(written: dict[str, DataFrame]) -> list[DataFrame]:
        known = {"Dim_Date": store.read("Dim_Date"), "Dim_Time": store.read("Dim_Time"), **written}
        relations = warehouse.order_relations(written["Fact_orders"], known) + warehouse.review_relations(written["Fact_reviews"], known)
        columns = column_violations({t: written[t] for t in ("Dim_customer", "Dim_seller", "Dim_product", "Fact_orders", "Fact_reviews")})
        return [warehouse.orphans(relations).where("orphans > 0"), columns.where("violations > 0")]

    return store.publish_checked(
        {"Fact_orders": fact_orders, "Fact_reviews": fact_reviews, "Fact_orders_rejects": others.unionByName(rejects), **warehouse.dimensions(mp)},
        checks,
        state={
            "fingerprint": fingerprint,
            "watermark": mark,
            "covered": [[mark, seen.isoformat()]] if mark and seen else [],
            "review_watermark": reviewed_until.isoformat() if reviewed_until else None,
            ORDERS.counter: last_item,
            REVIEWS.counter: last_review,
            **warehouse.last_extract(mp),
            **warehouse.calendar_state(mp),
        },
        partition_by={name: MONTH for fact in (ORDERS, REVIEWS) for name in (fact.table, fact.cells)},
        modes=modes,
        partitions=months,
        derived=[*_cube_steps(store, months, modes), watermark],
    )


def run_changes(store: TableStore, before: int, after: int) -> DataFrame:
    """How the customers, facts, rejects and cubes of two runs differ: rows
    before and after, and rows inserted, updated and deleted. Surrogate keys
    count by what they stand for."""
    old, new = (TableStore(store.spark, store.root, as_of=run) for run in (before, after))
    customers = new.read("Dim_customer")
    changes = {t: row_changes(old.read(t), new.read(t), keys, ignore) for t, (keys, ignore) in COMPARED.items()}
    for fact in (ORDERS, REVIEWS):
        # Folders that both versions share hold the same rows.
        months = new.replaced_since(fact.table, before)
        sides = [s.read(fact.table) if months is None else s.read(fact.table).where(in_partitions(months)) for s in (old, new)]
        changes[fact.table] = _fact_changes(fact, *sides, customers)
    counts = []
    for table, changed in sorted(changes.items()):
        name = F.lit(table).alias("table_name")
        rows = [s.read(table).select(name, F.lit(side).alias("what")) for s, side in ((old, "before"), (new, "after"))]
        counts += [df.groupBy("table_name", "what").count() for df in (*rows, changed.select(name, F.col("action").alias("what")))]
    named = {"rows_before": "before", "inserted": "insert", "updated": "update", "deleted": "delete", "rows_after": "after"}
    measures = [F.sum(F.when(F.col("what") == what, F.col("count")).otherwise(0)).alias(c) for c, what in named.items()]
    tables = store.spark.createDataFrame([(t, "none", 0) for t in changes], "table_name string, what string, count long")
    return union_all([*counts, tables]).groupBy("table_name").agg(*measures)


def warehouse_update_run(
    spark: SparkSession,
    data_dir: str,
    first_run_until: dt.datetime = warehouse.FIRST_RUN_EXTRACTED_UNTIL,
    store_dir: str | None = None,
) -> DataFrame:
    """Bring a published warehouse up to date and report, per table, the rows
    inserted, updated and deleted.

    A store without a warehouse first gets one from the orders extracted up to
    ``first_run_until``, the reviews created before it and no later customer
    extract.
    """
    store = TableStore(spark, store_dir or new_scratch_path(spark, "update-run"))
    if not store.has("Fact_orders"):
        mp = Marketplace(spark, data_dir, store=store)
        extracts = {
            "order_headers": warehouse.first_run_headers(mp, first_run_until),
            "order_reviews": mp.raw("order_reviews").where(F.col("review_creation_date") < F.lit(first_run_until)),
            "customer_updates": mp.raw("customer_updates").where(F.lit(False)),
        }
        warehouse.publish_warehouse(store, Marketplace(spark, data_dir, store=store, extracts=extracts), sources=False)
    if not (store.has(ORDERS.cube) and store.has(REVIEWS.cube)):
        store_cubes(store)
    before = store.next_run_id() - 1
    return run_changes(store, before, update_warehouse(store, data_dir) or before)
