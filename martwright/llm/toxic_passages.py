"""Toxic passages in texts, and a document score made from them.

Each word gets the log odds of standing in toxic rather than other texts, with
a Dirichlet prior that gives a word its share of all texts beforehand; the
lower end of the estimate counts, so rare words need evidence. Words that do
not stand out cost a little. One scan over a text finds every maximal-scoring
passage in linear time.

How often chance makes a passage of score S in n other words follows the
extreme-value law K n exp(-lambda S): lambda comes from the words' frequencies
in other texts, K from the passages found there. What the passages of a text
exceed chance by adds up, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.keys import materialize

_WORD = re.compile(r"[^\W_]+")
_PASSAGE = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("score", T.DoubleType())])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("passages", T.ArrayType(_PASSAGE))])


@dataclass(frozen=True)
class ToxicModel:
    """``weights``: log odds of words that stand out. ``cost``: of any word in
    a passage. ``rate`` and ``scale``: lambda and K of the extreme-value law.
    ``base`` and ``slope``: of the logistic curve."""

    weights: dict[str, float] = field(default_factory=dict)
    cost: float = 0.2
    rate: float = 1.0
    scale: float = 1.0
    base: float = 0.0
    slope: float = 0.0


def maximal_passages(values: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words: ``(first, last, score)``. ``values``
    has the places and gains of the words that stand out, in order; every word
    costs ``cost``. Each found run remembers the nearest earlier one that
    starts from a lower sum, so that runs are looked at a bounded number of
    times."""
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, earlier lower run
    total, after = 0.0, 0
    for place, value in values:
        total -= cost * (place - after)
        first, before = place, total
        total += value - cost
        after = place + 1
        if value <= cost:
            continue
        lower = len(runs) - 1
        while True:
            while lower >= 0 and runs[lower][2] >= before:
                lower = runs[lower][4]
            if lower < 0 or runs[lower][3] >= total:
                runs.append((first, place, before, total, lower))
                break
            first, before = runs[lower][0], runs[lower][2]
            earlier = runs[lower][4]
            del runs[lower:]
            lower = earlier
    return [(first, last, end - start) for first, last, start, end, _ in runs]


def toxic_passages(text: Column, model: ToxicModel) -> Column:
    """``n_words`` of a text and its ``passages`` (number of the first and the
    last word, score); a missing text has none."""

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = _WORD.findall((text or "").lower())
            values = [(i, model.weights[w]) for i, w in enumerate(words) if w in model.weights]
            rows.append((len(words), maximal_passages(values, model.cost)))
        return pd.DataFrame(rows, columns=["n_words", "passages"])

    return scan(text)


def excess(found: Column, model: ToxicModel) -> Column:
    """By how much, in log odds, a text's passages exceed chance together."""
    chance = F.log(F.lit(model.scale) * F.greatest(found["n_words"], F.lit(1)))
    return F.aggregate(
        found["passages"], F.lit(0.0), lambda sum_, p: sum_ + F.greatest(F.lit(0.0), model.rate * p["score"] - chance)
    )


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Base and slope of the logistic curve through (x, y), slightly held
    towards zero so that separable labels have an answer."""
    design = np.column_stack((np.ones_like(x), x))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        beta = beta + np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def _rate(weights: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """The positive root of E[exp(lambda * score)] = 1 for words drawn from
    other texts."""
    over = lambda r: (1 - shares.sum() + (shares * np.exp(r * weights)).sum()) * math.exp(-r * cost) > 1
    low, high = 0.0, 1.0
    while not over(high) and high < 64:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if over(middle) else (middle, high)
    return high


def fit_toxic_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    prior: float = 10_000.0,
    least: float = 1.0,
    certainty: float = 1.645,
    cost: float = 0.2,
) -> ToxicModel:
    """Learn from the labelled documents that come first by a hash, at most
    ``max_labelled``. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Exact
    copies among them count once. The words' shares beforehand come from all
    ``documents``. ``prior`` is the weight of the Dirichlet prior in words,
    ``least`` the log odds from which a word stands out, ``certainty`` the
    standard errors taken off first."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most max_labelled pairs of numbers.
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = materialize(
        documents.join(sample, "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text")).distinct(), "labelled"
    )
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))).alias("word")
    everywhere = materialize(documents.select(words).groupBy("word").agg(F.count("*").cast("double").alias("everywhere")), "all-words")
    labelled = texts.select("toxic", words).groupBy("word").agg(F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    counts = materialize(labelled.join(everywhere, "word"), "words")
    total = counts.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).first()
    # Without words to go by, a text is as likely toxic as a labelled one.
    of_texts = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    plain = ToxicModel(cost=cost, base=math.log((of_texts["toxic"] + 0.5) / (of_texts["n"] - of_texts["toxic"] + 1.5)))
    if not total["a"] or not total["b"]:
        return plain
    expected = F.lit(prior / everywhere.agg(F.sum("everywhere")).first()[0]) * F.col("everywhere")
    a, b = F.col("a") + expected, F.col("b") + expected
    odds = F.log(a / (total["a"] + prior - a)) - F.log(b / (total["b"] + prior - b))
    weight = odds - certainty * F.sqrt(1 / a + 1 / b)
    # At most the words of max_labelled documents, in fact the few that stand out.
    strong = counts.select("word", weight.alias("weight"), (b / (total["b"] + prior)).alias("share")).where(F.col("weight") >= least).toPandas()
    if strong.empty:
        return plain
    weights = dict(zip(strong["word"], strong["weight"].astype(float)))
    rate = _rate(strong["weight"].to_numpy(float), strong["share"].to_numpy(float), cost)
    model = ToxicModel(weights, cost, rate)
    found = materialize(texts.select("toxic", toxic_passages(F.col("text"), model).alias("found")), "passages")
    other = found.where("toxic = 0").agg(F.sum("found.n_words").alias("n"), F.sum(F.size("found.passages")).alias("passages")).first()
    scale = (other["passages"] + 1) / max(1, other["n"]) * math.exp(rate * (min(weights.values()) - cost))
    model = ToxicModel(weights, cost, rate, scale)
    points = found.select(excess(F.col("found"), model).alias("x"), F.col("toxic").cast("double").alias("y")).toPandas()
    return ToxicModel(weights, cost, rate, scale, *_curve(points["x"].to_numpy(), points["y"].to_numpy()))


def toxicity(documents: DataFrame, model: ToxicModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the significant ``passages`` of every
    document; a missing text counts as empty."""
    found = documents.select("doc_id", toxic_passages(F.col("text"), model).alias("found"))
    score = 1 / (1 + F.exp(-(model.base + model.slope * excess(F.col("found"), model))))
    chance = F.log(F.lit(model.scale) * F.greatest(F.col("found.n_words"), F.lit(1)))
    return found.select("doc_id", score.alias("score"), F.filter("found.passages", lambda p: model.rate * p["score"] > chance).alias("passages"))


def held_out_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the
    held-out fifth (by a checksum of ``doc_id``): ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from one half on)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxic_model(documents, labels.where(~held_out), max_labelled)
    return toxicity(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
