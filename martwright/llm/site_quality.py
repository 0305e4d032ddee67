"""Document quality from the text and from the site it comes from.

The evidence of a text is the log Bayes factor of a logistic classifier over
the text's make-up (shares of letters, capitals, digits and each punctuation
mark, word length, repetition). The prior of a text is its site's share of good
texts, estimated at two levels by empirical Bayes: a host's share is shrunk
towards the global share and a path's share towards its host's, the more so
the fewer texts they have. The strength of the shrinking comes from how much
hosts differ. Evidence and prior add up as log odds.

Sites are summed up by grouped aggregation over all documents; the classifier
is fitted on a bounded sample of labelled ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.keys import materialize

_MOST = 1e6
"""Greatest strength of the shrinking: sites do not differ."""

_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def make_up(text: str | None) -> np.ndarray:
    """What a text consists of, as numbers between 0 and about 2."""
    raw = (text or "").encode("utf-8")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = [counts[97:123], counts[65:91], counts[48:58], counts[32:33], counts[10:11], counts[128:], *(counts[m : m + 1] for m in _MARKS)]
    words = raw.split()
    shares = np.sqrt([k.sum() for k in kinds]) / np.sqrt(max(1, len(raw)))
    rest = [len(set(words)) / max(1, len(words)), min(2.0, len(raw) / (10 * max(1, len(words)))), np.log1p(len(words)) / 10]
    return np.concatenate((shares, rest)).astype(np.float32)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _make_up(texts: pd.Series) -> pd.Series:
    return pd.Series([make_up(t) for t in texts], dtype=object)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _evidence(features: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """``features`` with ``evidence``, the log Bayes factor for a good text,
    and ``good``, the probability that the text alone gives. With labels of
    one kind only, or none, the text says nothing."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled pairs of numbers.
    training = materialize(features.join(F.broadcast(sample), "doc_id").select("label", array_to_vector("features").alias("features")), "training")
    share = training.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return features.withColumns({"evidence": F.lit(0.0), "good": F.lit(0.5 if share is None else share)})
    model = LogisticRegression(regParam=0.001, maxIter=60).fit(training)
    scored = model.transform(features.withColumn("features", array_to_vector("features")))
    return scored.select(
        *[c for c in features.columns if c != "features"],
        (vector_to_array("rawPrediction")[1] - float(np.log(share / (1 - share)))).alias("evidence"),
        vector_to_array("probability")[1].alias("good"),
    )


def _shrunk(good: Column, n: Column, towards: Column, strength: float) -> Column:
    return (good + strength * towards) / (n + strength)


def _site_share(mean: float, strength: float, left_out: Column | None = None) -> Column:
    """A site's share of good texts, shrunk towards its host's and the global
    share; without one of its texts, whose ``good`` is ``left_out``."""
    good, one = (F.lit(0.0), 0) if left_out is None else (left_out, 1)
    host = _shrunk(F.col("host_good") - good, F.col("host_n") - one, F.lit(mean), strength)
    own = _shrunk(F.col("site_good") - good, F.col("site_n") - one, host, strength)
    # Sums less one of their parts may miss the range by a rounding error.
    return F.least(F.greatest(F.when(F.col("path") == "", host).otherwise(own), F.lit(1e-6)), F.lit(1 - 1e-6))


def site_sums(scored: DataFrame) -> tuple[DataFrame, float, float]:
    """Good texts and texts per ``host`` and ``path`` and of the whole host, the
    global share, and the strength of the shrinking: how many texts of its own
    a site needs to count as much as what it is shrunk towards.

    The strength is the variance of texts within a host over that between
    hosts, less the part of it that the chance within small hosts explains.
    Hosts of one text each show no difference that is not chance."""
    good = F.col("good")
    paths = materialize(
        scored.groupBy("host", "path").agg(F.sum(good).alias("site_good"), F.sum(good * good).alias("squares"), F.count("*").alias("site_n")), "sites"
    )
    hosts = materialize(
        paths.groupBy("host").agg(F.sum("site_good").alias("host_good"), F.sum("squares").alias("squares"), F.sum("site_n").alias("host_n")), "hosts"
    )
    of_mean = F.col("host_good") * F.col("host_good") / F.col("host_n")
    t = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum("host_n").alias("n"),
        F.sum("host_good").alias("good"),
        F.sum(F.col("squares") - of_mean).alias("within"),
        F.sum(of_mean).alias("between"),
        F.sum(F.col("host_n").cast("double") * F.col("host_n")).alias("sizes"),
    ).first()
    mean, strength = 0.5, _MOST
    if t["n"]:
        mean = min(max(t["good"] / t["n"], 1e-6), 1 - 1e-6)
    if t["n"] and 1 < t["hosts"] < t["n"]:
        noise = max(t["within"], 0.0) / (t["n"] - t["hosts"])
        differ = (t["between"] - t["good"] ** 2 / t["n"] - (t["hosts"] - 1) * noise) / (t["n"] - t["sizes"] / t["n"])
        if differ > 1e-12:
            strength = min(max(noise / differ, 1.0), _MOST)
    return paths.drop("squares").join(hosts.drop("squares"), "host"), mean, strength


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``site_share``, the share of good texts, per ``host`` and ``path``."""
    sums, mean, strength = site_sums(scored)
    return sums.select("host", "path", _site_share(mean, strength).alias("site_share"))


def document_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``doc_id``, ``evidence``, ``site_share``, ``quality`` (the probability
    that the text is good) and ``keep`` (at least one half) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); the ``max_labelled``
    of them that come first by a hash are used. ``source`` is a host or
    host/path; a missing one counts as a site of its own, a missing text as
    empty. A text's ``site_share`` comes from the other texts of its site, as
    its own evidence counts already.
    """
    source = F.regexp_replace(F.coalesce("source", F.lit("")), "^[a-z]+://", "")
    parts = F.split(source, "/")
    features = materialize(
        documents.select("doc_id", parts[0].alias("host"), F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")).alias("path"), _make_up("text").alias("features")),
        "make-up",
    )
    scored = materialize(_evidence(features, labels, max_labelled), "evidence")
    # Written first, so that Spark knows its size when it picks the join.
    sums, mean, strength = site_sums(scored)
    placed = scored.join(materialize(sums, "site-sums"), ["host", "path"]).withColumn("site_share", _site_share(mean, strength, F.col("good")))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("site_share")))))
    return placed.select(
        "doc_id", "evidence", "site_share", quality.alias("quality"), (quality >= 0.5).alias("keep")
    )
