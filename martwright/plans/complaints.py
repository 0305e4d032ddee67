"""What buyers complain about, from the text of their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import composed
from martwright.operators.keys import materialize
from martwright.operators.skew import salted_join
from martwright.plans.model import Marketplace

WORD = r"[\p{L}\p{M}]+"


def complaint_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the reviews of each English product category: the reviews
    that hold it, those of them with one or two stars, and how much more common
    it is in such reviews than in all (``lift``)."""
    mp = Marketplace.of(spark, data_dir)
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = F.array_distinct(F.regexp_extract_all(composed(text), F.lit(WORD), F.lit(0)))
    reviews = mp.raw("order_reviews").distinct().select("order_id", (F.col("review_score") <= 2).cast("int").alias("low"), words.alias("words"))
    english = mp.dim_product.select(F.col("productID_BK").alias("product_id"), "product_category_name_english")
    bought = mp.raw("order_items").select("order_id", "product_id").distinct()
    categories = salted_join(bought, english, "product_id", mp.hot_keys("product_id"), "inner").select("order_id", "product_category_name_english").distinct()
    told = materialize(reviews.where(F.size("words") > 0).join(categories, "order_id"), "category-reviews")
    counts = [F.count("*").alias("reviews"), F.sum("low").alias("low_reviews")]
    per_word = told.select("product_category_name_english", "low", F.explode("words").alias("word")).groupBy("product_category_name_english", "word").agg(*counts)
    # One row for each category of the fixed dictionary.
    whole = told.groupBy("product_category_name_english").agg(F.count("*").alias("_all"), F.sum("low").alias("_low"))
    lift = F.try_divide(F.col("low_reviews") / F.col("_low"), F.col("reviews") / F.col("_all"))
    return per_word.join(F.broadcast(whole), "product_category_name_english").select(
        "product_category_name_english", "word", "reviews", "low_reviews", F.when(F.col("_low") > 0, lift).alias("lift")
    )
