"""Quality and toxicity: laws of their parts and accuracy on held-out labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martwright.llm import site_quality as sq
from martwright.llm import toxic_passages as tp
from tests.conftest import data_dir


def _tables(spark, size="sf0.1"):
    return [spark.read.parquet(f"{data_dir(size)}/{name}.parquet") for name in ("documents", "labels")]


def test_quality_of_held_out_documents(spark):
    documents, labels = _tables(spark)
    held_out = F.col("doc_id") % 5 == 0
    found = sq.document_quality(documents, labels.where(~held_out))
    assert found.count() == documents.count()
    judged = found.join(labels.where(held_out & F.col("quality").isNotNull()), "doc_id").select((found.keep == (labels.quality == 1)).alias("right"))
    assert judged.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.97


def test_sparse_sites_lean_on_their_host_and_hosts_on_all(spark):
    rows = [("a", "big", 0.9)] * 200 + [("a", "small", 0.1)] + [("b", "", 0.2)] * 200 + [("c", "", 1.0)]
    shares = {(r.host, r.path): r.site_share for r in sq.site_posteriors(spark.createDataFrame(rows, "host string, path string, good double")).collect()}
    mean = sum(r[2] for r in rows) / len(rows)
    assert abs(shares["a", "big"] - 0.9) < 0.02 and abs(shares["b", ""] - 0.2) < 0.02
    assert 0.1 < shares["a", "small"] < shares["a", "big"]
    assert mean < shares["c", ""] < 1.0


def test_quality_without_labels_texts_or_sources(spark):
    documents = spark.createDataFrame([(1, None, None), (2, "", "h/p"), (None, "some text", "https://h/q")], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.keep and r.evidence == 0 for r in sq.document_quality(documents, none).collect())
    assert sq.document_quality(documents.limit(0), none).count() == 0


def _slow_passages(values: dict[int, float], n: int, cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs by their definition: the best run, then the
    same left and right of it."""

    def within(first: int, last: int) -> list[tuple[int, int, float]]:
        sums = [(sum(values.get(k, 0) - cost for k in range(i, j + 1)), -(j - i), -i, i, j) for i in range(first, last + 1) for j in range(i, last + 1)]
        if not sums or max(sums)[0] <= 1e-12:
            return []
        best, _, _, i, j = max(sums)
        return [*within(first, i - 1), (i, j, best), *within(j + 1, last)]

    return within(0, n - 1)


def test_passages_equal_their_definition():
    rnd = random.Random(4)
    for _ in range(300):
        n = rnd.randrange(1, 22)
        values = {i: rnd.choice((0.5, 1.0, 2.25, 3.5)) for i in range(n) if rnd.random() < 0.4}
        found = tp.maximal_passages(sorted(values.items()), 0.61)
        expected = _slow_passages(values, n, 0.61)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in expected]
        assert all(abs(x[2] - y[2]) < 1e-9 for x, y in zip(found, expected))


def test_toxicity_of_held_out_documents(spark):
    documents, labels = _tables(spark)
    rows = tp.held_out_toxicity(documents, labels)
    assert rows.count() == documents.count()
    judged = rows.where("held_out").join(labels.where("toxic IS NOT NULL"), "doc_id").toPandas()
    toxic, clean = judged[judged.toxic == 1], judged[judged.toxic == 0]
    assert toxic.predicted.mean() > 0.8 and clean.predicted.mean() < 0.02
    assert judged.score.between(0, 1).all() and (judged.predicted == (judged.score >= 0.5)).all()


def test_toxicity_without_labels_or_texts(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (None, "text")], "doc_id long, text string")
    rows = tp.held_out_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 and r.passages == [] for r in rows)
    assert not any(r.predicted for r in rows)


def test_nothing_is_toxic_after_clean_labels_only(spark):
    documents = spark.createDataFrame([(i, f"some words {i}") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(30)], "doc_id long, toxic int")
    assert all(r.score < 0.1 and r.predicted == 0 for r in tp.held_out_toxicity(documents, labels).collect())


def _plain_site_shares(rows: list[tuple[str, str, float]]) -> list[float]:
    """Each text's site share from the other texts of its site, by the
    definition: shrunk by the variance within over that between hosts."""
    hosts: dict[str, list[float]] = {}
    for host, _, good in rows:
        hosts.setdefault(host, []).append(good)
    n, mean = len(rows), sum(r[2] for r in rows) / len(rows)
    means = {h: sum(g) / len(g) for h, g in hosts.items()}
    noise = sum((good - means[host]) ** 2 for host, _, good in rows) / (n - len(hosts))
    between = sum(len(g) * (means[h] - mean) ** 2 for h, g in hosts.items()) - (len(hosts) - 1) * noise
    differ = between / (n - sum(len(g) ** 2 for g in hosts.values()) / n)
    strength = min(max(noise / differ, 1.0), 1e6) if differ > 1e-12 else 1e6
    shares = []
    for i, (host, path, _) in enumerate(rows):
        others = [r for j, r in enumerate(rows) if j != i and r[0] == host]
        share = (sum(r[2] for r in others) + strength * mean) / (len(others) + strength)
        own = [r[2] for r in others if r[1] == path]
        shares.append(share if path == "" else (sum(own) + strength * share) / (len(own) + strength))
    return shares


def test_site_shares_equal_their_definition(spark):
    rnd = random.Random(5)
    level = {h: rnd.random() for h in "abcdefgh"}
    rows = [(h, rnd.choice(("", "p", "q")), min(1.0, max(0.0, rnd.gauss(level[h], 0.3)))) for h in rnd.choices("abcdefgh", k=150)]
    scored = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, host string, path string, good double")
    sums, mean, strength = sq.site_sums(scored)
    found = scored.join(sums, ["host", "path"]).select("i", sq._site_share(mean, strength, F.col("good")).alias("s")).orderBy("i").collect()
    assert all(abs(r.s - s) < 1e-9 for r, s in zip(found, _plain_site_shares(rows), strict=True))


def test_hosts_of_one_text_each_show_no_difference(spark):
    rows = [(f"h{i}", "", float(i % 2)) for i in range(2000)]
    shares = [r.site_share for r in sq.site_posteriors(spark.createDataFrame(rows, "host string, path string, good double")).collect()]
    assert all(abs(s - 0.5) < 0.01 for s in shares)
    # The same hosts beside two large ones that do not differ either.
    rows += [(h, "", float(i % 2)) for h in "ab" for i in range(500)]
    shares = [r.site_share for r in sq.site_posteriors(spark.createDataFrame(rows, "host string, path string, good double")).collect()]
    assert all(abs(s - 0.5) < 0.1 for s in shares)
