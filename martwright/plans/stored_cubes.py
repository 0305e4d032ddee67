"""Cubes kept beside the published order fact, so that a load adds its own rows
to them and reports on any slice need not read the fact.

Two tables follow the fact run by run. ``Orders_cube_cells`` holds sums, which
merge by adding. ``Slice_members`` holds who appears in each cell of the slices
(customers, sellers, products), as distinct counts of smaller slices cannot be
added. An order lies in one month and one state but may hold several
categories, so two numbers that do add up are enough for orders: those counted
in each category and those counted once.

When a run of the fact replaces months, its rows take the place of theirs here.
A seller's or product's changed attributes show from the next full load on.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.money import cents, exact
from martwright.operators.cube import grouping_sets_cube
from martwright.operators.keys import materialize
from martwright.plans.cubes import ORDER_ATTRIBUTES, ORDER_LEVELS, REVIEW_ATTRIBUTES, REVIEW_LEVELS, order_star
from martwright.plans.model import PublishedWarehouse
from martwright.plans.star import prune_year_month
from martwright.plans.warehouse import fact_orders_full
from martwright.session import new_scratch_path
from martwright.sources.store import TableStore

PARTITION = ["fact_year", "fact_month"]
SLICE = ["Year", "Month", "customer_state", "product_category_name_english"]
KINDS = {"customers": "customer", "sellers": "sellerID_FK", "products": "productID_FK"}


def follow(store: TableStore, source: str, derive: Callable[[DataFrame], dict[str, DataFrame]]) -> int:
    """Bring the tables that ``derive`` makes of the rows of ``source`` up to date
    with it. Each run of ``source`` since the last call is read alone, and its
    derived rows are added or take the place of the same partitions, as its own
    did. Returns the number of runs read."""
    name = f"{source}.followed"
    done = store.state().get(name, 0)
    entries = [e for e in store.manifest() if e["table_name"] == source and e["path"]]
    last_full = max((e["run_id"] for e in entries if e["mode"] == "replace"), default=0)
    schema = store.read(source).schema
    pending = [e for e in entries if e["run_id"] >= max(last_full, done + 1)]
    for entry in pending:
        rows = store.spark.read.schema(schema).parquet(entry["path"])
        partitions = json.loads(entry["partitions"]) if entry["partitions"] else None
        derived = derive(rows)
        store.publish_checked(
            derived,
            lambda written: [],
            state={name: entry["run_id"]},
            mode=entry["mode"],
            partition_by={table: PARTITION for table in derived},
            partitions={table: partitions for table in derived} if partitions else None,
        )
    return len(pending)


def _star(store: TableStore, rows: DataFrame) -> DataFrame:
    """Rows of the fact with the attributes of the published dimensions and one
    number for all versions of a customer. Written once: cells and members are
    both read from it, so each dimension meets the fact once."""
    published = PublishedWarehouse(store.spark, store.root)
    versions = Window.partitionBy("customerID_BK")
    published.customer_history = published.customer_history.withColumn("customer", F.min("customerID_SK").over(versions))
    published.fact_orders = rows
    star = order_star(published, customer_columns=["customer"])
    return materialize(star.select(*PARTITION, *ORDER_ATTRIBUTES, "orderID_BK", *KINDS.values(), "price", "freight_value"), "order-star")


def cube_cells(star: DataFrame) -> DataFrame:
    """Sums by all attributes of the order cube at once."""
    return star.groupBy(*PARTITION, *ORDER_ATTRIBUTES).agg(
        F.count("*").alias("item_rows"), F.sum(exact(F.col("price"))).alias("price"), F.sum(exact(F.col("freight_value"))).alias("freight")
    )


def slice_members(star: DataFrame) -> DataFrame:
    """Who appears in each cell of the slices: ``kind``, ``number`` and, for a
    cell itself (kind ``cell``), its rows and orders."""
    cell = [*PARTITION, *SLICE]
    of_order = star.groupBy(*cell, "orderID_BK").agg(F.count("*").alias("item_rows"))
    place = F.row_number().over(Window.partitionBy("orderID_BK").orderBy("product_category_name_english"))
    cells = of_order.withColumn("once", (place == 1).cast("long")).groupBy(*cell).agg(
        F.sum("item_rows").alias("item_rows"), F.count("*").alias("orders"), F.sum("once").alias("orders_once")
    )
    each = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("number")) for kind, c in KINDS.items()])).alias("m")
    members = star.select(*cell, each).select(*cell, "m.*").distinct()
    return members.unionByName(cells.withColumn("kind", F.lit("cell")), allowMissingColumns=True)


def update_order_cubes(store: TableStore) -> int:
    """Add what was loaded into the order fact since the last update."""

    def derive(rows: DataFrame) -> dict[str, DataFrame]:
        star = _star(store, rows)
        return {"Orders_cube_cells": cube_cells(star), "Slice_members": slice_members(star)}

    return follow(store, "Fact_orders", derive)


def orders_cube_of(cells: DataFrame) -> DataFrame:
    """The order cube from its cells' sums."""
    measures = [
        F.sum("item_rows").alias("item_rows"),
        cents(F.sum("price")).alias("price_sum"),
        cents(F.sum("freight")).alias("freight_sum"),
    ]
    return grouping_sets_cube(cells, ORDER_LEVELS, ORDER_ATTRIBUTES, measures)


def stored_orders_cube(store: TableStore) -> DataFrame:
    """The order cube from the stored sums."""
    return orders_cube_of(store.read("Orders_cube_cells"))


def review_cells(star: DataFrame) -> DataFrame:
    """Sums by all attributes of the review cube at once."""
    return star.groupBy(*PARTITION, *REVIEW_ATTRIBUTES).agg(F.count("*").alias("review_count"), F.sum("review_score").alias("score_sum"))


def reviews_cube_of(cells: DataFrame) -> DataFrame:
    """The review cube from its cells' sums."""
    measures = [F.sum(c).alias(c) for c in ("review_count", "score_sum")]
    cube = grouping_sets_cube(cells, REVIEW_LEVELS, REVIEW_ATTRIBUTES, measures)
    return cube.withColumn("score_mean", F.col("score_sum") / F.col("review_count"))


def _slices() -> Column:
    """Each slice that a cell belongs to: every attribute has its value or is
    open. ``closed`` tells an open attribute from a missing value."""
    none = F.lit(None).cast("string")
    return F.explode(
        F.array(
            *[
                F.struct(*[(F.col(c) if kept else none).alias(c) for c, kept in zip(SLICE, closed)], F.lit("".join(map(str, closed))).alias("closed"))
                for closed in product((0, 1), repeat=len(SLICE))
            ]
        )
    ).alias("s")


def distinct_counts(store: TableStore, years=None, months=None) -> DataFrame:
    """Item rows and distinct orders, customers, sellers and products of every
    slice, of the selected years and months only, from the stored members."""
    members = prune_year_month(store.read("Slice_members"), years, months)
    keys = [*SLICE, "closed"]
    cells = members.where("kind = 'cell'").select(_slices(), "item_rows", "orders", "orders_once").select("s.*", "item_rows", "orders", "orders_once")
    in_category = F.substring("closed", len(SLICE), 1) == "1"
    sums = cells.select(*keys, "item_rows", F.when(in_category, F.col("orders")).otherwise(F.col("orders_once")).alias("orders"))
    # All cells of a member meet in one task, which counts it once for each of
    # its slices, so only sums are shuffled after that.
    seen = members.where("kind <> 'cell'").select("kind", "number", *SLICE).repartition("kind", "number")
    once = seen.select("kind", "number", _slices()).select("kind", "number", "s.*").distinct()
    counted = once.select(*keys, *[(F.col("kind") == kind).cast("long").alias(kind) for kind in KINDS])
    columns = ["item_rows", "orders", *KINDS]
    both = sums.unionByName(counted, allowMissingColumns=True).groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    return both.select(*SLICE, *columns)


def distinct_counts_cube(spark: SparkSession, data_dir: str, store_dir: str | None = None, years=None, months=None) -> DataFrame:
    """Exact numbers of distinct orders, customers, sellers and products for
    every slice by year, month, customer state and category (NULL: all values).

    The counts are stored as ``Distinct_counts`` for the report pages. With
    ``years`` or ``months`` those selected count as one slice, answered from the
    stored members. A store without an order fact gets one first.
    """
    store = TableStore(spark, store_dir or new_scratch_path(spark, "distinct-counts"))
    if not store.has("Fact_orders"):
        fact_orders_full(spark, data_dir, store.root)
    if update_order_cubes(store) or not store.has("Distinct_counts"):
        store.publish({"Distinct_counts": distinct_counts(store)})
    return store.read("Distinct_counts") if years is None and months is None else distinct_counts(store, years, months)
