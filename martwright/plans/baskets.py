"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.keys import materialize
from martwright.operators.skew import frequent_key_lists, salted_join
from martwright.plans.model import Marketplace

BLOCK = 500
"""Products of an order that are paired in one go; larger orders are cut into
blocks, and each two blocks meet on their own."""


def pairs_in_groups(held: DataFrame, group: str, member: str, block: int = BLOCK) -> DataFrame:
    """Every two members of each group, ``a`` before ``b``, one row for each
    group that holds both. ``held`` has each member of a group once. A group of
    n members has n * n / 2 pairs, which spread over (n / block) ** 2 / 2 keys."""
    sizes = held.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    placed = held.join(sizes, group).select(group, member, F.pmod(F.xxhash64(member), blocks).alias("own"), (blocks - 1).alias("last"))
    left = placed.select(group, F.col(member).alias("a"), F.col("own").alias("i"), F.explode(F.sequence("own", "last")).alias("j"))
    right = placed.select(group, F.col(member).alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("own"))).alias("i"), F.col("own").alias("j"))
    met = left.join(right, [group, "i", "j"]).where("i < j OR a < b")
    return met.select(group, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two products that an order holds both of: in how many orders, and
    how much more often than if products were bought independently (``lift``)."""
    items = Marketplace.of(spark, data_dir).raw("order_items")
    held = materialize(items.select("order_id", "product_id").distinct(), "baskets")
    orders = held.select("order_id").distinct().count()
    pairs = pairs_in_groups(held, "order_id", "product_id").groupBy(F.col("a").alias("product_a"), F.col("b").alias("product_b"))
    pairs = materialize(pairs.agg(F.count("*").alias("orders_together")), "product-pairs")
    totals = held.groupBy("product_id").agg(F.count("*").alias("n"))
    # A product bought with most others stands in most pairs.
    hot = frequent_key_lists({side: (pairs, f"product_{side}") for side in "ab"})
    for side in "ab":
        each = totals.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = salted_join(pairs, each, f"product_{side}", hot[side], "inner")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
