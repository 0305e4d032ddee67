"""Where every order item and its money went between the sources and the
published order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.calendar import year_month
from martwright.functions.money import cents, exact_sum
from martwright.operators.keys import materialize
from martwright.plans import warehouse
from martwright.plans.model import Marketplace
from martwright.session import new_scratch_path
from martwright.sources.store import TableStore


def reconcile_order_totals(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Orders, items and money per purchase month and outcome: ``loaded``, the
    reason of a reject, ``no_order``, ``not_loaded`` (in the sources only) or
    ``no_items``.

    Compares the extracts with the warehouse published in ``warehouse_dir``;
    without one, one is published first. Raises ``ValueError`` if the fact holds
    other rows or other money than the loaded source items.
    """
    if warehouse_dir is None:
        warehouse_dir = new_scratch_path(spark, "warehouse")
        warehouse.warehouse_load_run(spark, data_dir, warehouse_dir)
    store = TableStore(spark, warehouse_dir, as_of=TableStore(spark, warehouse_dir).next_run_id() - 1)
    fact = store.read("Fact_orders")
    keys = [F.col("orderID_BK").alias("order_id"), F.col("order_item_BK").alias("order_item_id")]
    rejects = store.read("Fact_orders_rejects").select(*keys, F.col("reason").alias("found"))
    ends = fact.select(*keys, F.lit("loaded").alias("found")).unionByName(rejects)

    mp = Marketplace.of(spark, data_dir)
    headers = mp.raw("order_headers").select("order_id", "order_purchase_timestamp", "extracted_at")
    orders = mp.current_orders_from(headers).select("order_id", year_month(F.col("order_purchase_timestamp")).alias("purchase_month"), F.lit(True).alias("known"))
    items = mp.items.select("order_id", "order_item_id", "price", "freight_value", F.lit(1).alias("item"))
    outcome = (
        F.when(F.col("item").isNull(), "no_items")
        .when(F.col("found").isNotNull(), F.col("found"))
        .when(F.col("known").isNull(), "no_order")
        .otherwise("not_loaded")
    )
    # By order first, which makes the count of distinct orders a plain one.
    per_order = items.join(ends, ["order_id", "order_item_id"], "left").join(orders, "order_id", "full").groupBy("order_id", "purchase_month", outcome.alias("outcome")).agg(
        F.count("item").alias("items"), exact_sum(F.col("price")).alias("price"), exact_sum(F.col("freight_value")).alias("freight")
    )
    none = F.lit(0).cast("decimal(30,6)")
    totals = materialize(
        per_order.groupBy("purchase_month", "outcome").agg(
            F.count("*").alias("orders"),
            F.sum("items").alias("item_rows"),
            F.coalesce(F.sum("price"), none).alias("price"),
            F.coalesce(F.sum("freight"), none).alias("freight"),
        ),
        "reconciled",
    )
    loaded = totals.where("outcome = 'loaded'").agg(F.coalesce(F.sum("item_rows"), F.lit(0)), F.coalesce(F.sum("price"), none), F.coalesce(F.sum("freight"), none)).first()
    stored = fact.agg(F.count("*"), F.coalesce(exact_sum(F.col("price")), none), F.coalesce(exact_sum(F.col("freight_value")), none)).first()
    if tuple(loaded) != tuple(stored):
        raise ValueError(f"the order fact holds {tuple(stored)} (rows, price, freight), its source items {tuple(loaded)}")
    return totals.select("purchase_month", "outcome", "orders", "item_rows", cents(F.col("price")).alias("price_sum"), cents(F.col("freight")).alias("freight_sum"))
