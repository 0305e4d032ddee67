"""Bring the stored order fact up to date with orders that the incremental load
never sees again: those that arrive late or change after they were loaded.

Only the orders in question are rebuilt. Their rows are compared with the stored
ones item by item, and only the months that hold a difference are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.keys import assign_surrogate_keys, materialize
from martwright.plans.model import Marketplace
from martwright.plans.warehouse import (
    FIRST_RUN_EXTRACTED_UNTIL,
    calendar_state,
    dimensions,
    fact_partition,
    first_run_headers,
    last_extract,
    load_order_fact,
    order_relations,
    orphans,
    stored_calendar,
)
from martwright.session import new_scratch_path
from martwright.sources.extracts import conform_schema
from martwright.sources.schemas import FACT_ORDERS
from martwright.sources.store import TableStore

ITEM = ["orderID_BK", "order_item_BK"]
VALUES = [c for c in FACT_ORDERS.fieldNames() if c not in (*ITEM, "order_item_SK")]
PARTITION = ["fact_year", "fact_month"]


def _seen_until(covered: list[list[str]], purchase: Column) -> Column:
    """The latest extract that the load of a purchase saw; NULL for purchases
    after the watermark, which the next increment loads."""
    case = F.lit(None).cast("timestamp_ntz")
    for watermark, extract in reversed(covered):
        mark, seen = (F.lit(dt.datetime.fromisoformat(x)).cast("timestamp_ntz") for x in (watermark, extract))
        case = F.when(purchase <= mark, seen).otherwise(case)
    return case


def missed_orders(mp: Marketplace, headers: DataFrame, covered: list[list[str]]) -> DataFrame:
    """Current rows of orders that were purchased up to the watermark and
    extracted after the load that should have had them."""
    if not covered:
        return mp.current_orders_from(headers).limit(0)
    earliest = min(extract for _, extract in covered)
    recent = headers.where(F.col("extracted_at") > F.lit(dt.datetime.fromisoformat(earliest))).select("order_id").distinct()
    current = mp.current_orders_from(headers.join(recent, "order_id", "left_semi"))
    return current.where(F.col("extracted_at") > _seen_until(covered, F.col("order_purchase_timestamp")))


def differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The items in which two versions of the same orders differ, with the
    ``action`` that makes ``stored`` equal ``rebuilt``: insert, update or
    delete. Deleted items show their stored values, others the rebuilt ones;
    ``order_item_SK`` and ``stored_date`` are the stored row's, if any."""
    old = stored.select(*ITEM, "order_item_SK", F.struct(*VALUES).alias("old"))
    both = old.join(rebuilt.select(*ITEM, F.struct(*VALUES).alias("new")), ITEM, "full_outer")
    action = (
        F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    )
    shown = F.when(F.col("new").isNull(), F.col("old")).otherwise(F.col("new")).alias("shown")
    changed = both.withColumn("action", action).where(F.col("action").isNotNull())
    return changed.select("order_item_SK", *ITEM, shown, "action", F.col("old.purchase_date_FK").alias("stored_date")).select(
        "order_item_SK", *ITEM, "shown.*", "action", "stored_date"
    )


def catch_up_orders(store: TableStore, data_dir: str) -> int | None:
    """Correct the order fact in ``store`` by the extracts in ``data_dir``.

    The corrected months, the rejected items of the missed orders, the
    dimensions and a table of the changes are checked and published in one
    step. Updated items keep their key and new ones continue after the greatest;
    the watermark stays. Returns the run id, or None if nothing differs.
    """
    state, days = store.state(), stored_calendar(store)
    if not state.get("watermark"):
        return None
    mp = Marketplace(store.spark, data_dir, *days, store=store) if days else Marketplace(store.spark, data_dir, store=store)
    headers = mp.raw("order_headers")
    orders = materialize(missed_orders(mp, headers, state.get("covered", [])), "missed-orders")
    if orders.isEmpty():
        return None
    ids = orders.select("order_id")
    items = mp.raw("order_items").join(ids, "order_id", "left_semi")
    lines = materialize(mp.order_lines(mp.orders_imputed_from(orders), items=items), "missed-lines")
    rebuilt = conform_schema(lines.where("reason IS NULL").withColumn("order_item_SK", F.lit(None)), FACT_ORDERS)
    fact = store.read("Fact_orders")
    of_missed = ids.withColumnRenamed("order_id", "orderID_BK")
    changes = materialize(differences(fact.join(of_missed, "orderID_BK", "left_semi"), rebuilt), "order-changes")
    if changes.isEmpty():
        return None

    last = int(state["max_order_item_SK"])
    inserted = assign_surrogate_keys(changes.where("action = 'insert'").drop("order_item_SK"), ITEM, "order_item_SK", start=last + 1)
    changes = materialize(changes.where("action <> 'insert'").unionByName(inserted), "keyed-changes")
    new_rows = changes.where("action <> 'delete'")
    greatest = new_rows.agg(F.max("order_item_SK")).first()[0] or last

    dates = changes.select(F.explode(F.array("stored_date", "purchase_date_FK")).alias("purchase_date_FK")).where("purchase_date_FK IS NOT NULL")
    # At most one row for each month that orders have.
    months = dates.select(*[c.alias(n) for n, c in fact_partition().items()]).distinct()
    touched = [row.asDict() for row in months.collect()]
    kept = fact.join(F.broadcast(months), PARTITION, "left_semi").join(changes.select(*ITEM), ITEM, "left_anti")
    columns = [*FACT_ORDERS.fieldNames(), *PARTITION]
    corrected = kept.select(columns).unionByName(new_rows.withColumns(fact_partition()).select(columns))
    rejects = lines.where("reason IS NOT NULL").select(*ITEM, "reason")
    if store.has("Fact_orders_rejects"):
        rejects = store.read("Fact_orders_rejects").join(of_missed, "orderID_BK", "left_anti").unionByName(rejects)
    dims = dimensions(mp)

    def checks(written: dict[str, DataFrame]) -> list[DataFrame]:
        known = {"Dim_Date": store.read("Dim_Date"), "Dim_Time": store.read("Dim_Time"), **written}
        return [orphans(order_relations(written["Fact_orders"], known)).where("orphans > 0")]

    seen = headers.agg(F.max("extracted_at")).first()[0]
    return store.publish_checked(
        {"Fact_orders": corrected, "Fact_orders_rejects": rejects, "Fact_orders_changes": changes.drop("stored_date"), **dims},
        checks,
        state={
            "max_order_item_SK": max(last, int(greatest)),
            "covered": [[state["watermark"], seen.isoformat()]],
            **last_extract(mp),
            **calendar_state(mp),
        },
        partition_by={"Fact_orders": PARTITION},
        modes={"Fact_orders": "patch", "Fact_orders_changes": "append"},
        partitions={"Fact_orders": touched},
    )


def fact_orders_catch_up(
    spark: SparkSession,
    data_dir: str,
    first_run_extracted_until: dt.datetime = FIRST_RUN_EXTRACTED_UNTIL,
    store_dir: str | None = None,
) -> DataFrame:
    """Load the order fact in two runs, the first over extracts up to
    ``first_run_extracted_until``, then correct the orders that both missed.
    Returns one row per corrected item and what was done to it."""
    mp = Marketplace.of(spark, data_dir)
    store = TableStore(spark, store_dir or new_scratch_path(spark, "catch-up"))
    load_order_fact(store, mp, first_run_headers(mp, first_run_extracted_until))
    load_order_fact(store, mp, mp.raw("order_headers"))
    run_id = catch_up_orders(store, data_dir)
    columns = [*FACT_ORDERS.fieldNames(), "action"]
    if run_id is None:
        return spark.createDataFrame([], FACT_ORDERS).withColumn("action", F.lit("").cast("string"))
    return spark.read.parquet(store.data_path("Fact_orders_changes", run_id)).select(columns)
