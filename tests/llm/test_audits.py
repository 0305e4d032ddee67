"""Source and filter audits against plain Python over every document."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from martwright.llm import filter_audit, source_divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, n string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _documents(number: int, seed: int) -> list[tuple]:
    """Made up for the test: common and rare words, stuck together by all kinds
    of marks and white space, in languages and sources that may be missing."""
    rnd = random.Random(seed)
    words = ["the", "The", "THE,", "word", "word-word", "(word)", "Éa", "éa", "naïve", "a b", "漢字", "x1y", "%", "7", "ÀB", "old|new"]
    rows = []
    for i in range(number):
        text = "".join(rnd.choice(words) + rnd.choice([" ", "\n", "\t ", "  ", "\x1c"]) for _ in range(rnd.choice([0, 3, 40, 260])))
        rows.append((i, rnd.choice([text, text.lower()]), rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "c", None]), "clash"))
    rows += [(number + i, rows[7 * i % number][1], "en", "a", None) for i in range(40)]
    return rows + [(number + 100, None, "xx", "a", None), (number + 101, "", "xx", "b", None), (number + 102, None, "xx", "b", None)]


def _divergence(rows: list[tuple], least: int, top: int) -> dict:
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    found = {}
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = Counter()
        for source in sources:
            whole.update(counts[lang, source])

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for source in sources:
            pairs = [(sum(abs(p[source][t] - p[o][t]) for t in kept), o) for o in sources - {source}]
            terms = [(p[source][t] - q[t], t) for t in kept if counts[lang, source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(ordered if part == "pair" else ordered[:top], 1):
                    found[lang, source, part, item] = (value, rank)
    return found


def test_a_term_is_counted_in_one_row_whatever_marks_stand_beside_it(spark):
    # Made up for the test: one word between changing marks and numbers.
    texts = [f"{i}Word{i}, (word) <{i}>word! \t" for i in range(200)] + ["", "12 + 3", None]
    rows = [(i, text, "en", f"site{i % 2}", 0) for i, text in enumerate(texts)]
    counted = source_divergence.counted_terms(spark.createDataFrame(rows, DOCUMENTS).coalesce(1)).collect()
    assert [(r.lang, r.term, r.documents) for r in counted] == [("en", "word", 200)]
    assert {c.source: c.n for c in counted[0].counts} == {"site0": 300, "site1": 300}


@pytest.mark.parametrize("least,top", [(1, 3), (30, 50), (10_000, 50)])
def test_source_divergence_equals_plain_counts(spark, least, top):
    rows = _documents(600, 1)
    result = source_divergence.source_divergence(spark.createDataFrame(rows, DOCUMENTS).repartition(3), least, top).collect()
    found = {(r.lang, r.source, r.part, r["item"]): (r.value, r.rank) for r in result}
    assert len(found) == len(result)
    assert found == _divergence(rows, least, top)


def test_terms_split_over_blocks_and_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TERMS_TOGETHER", 3)
    monkeypatch.setattr(source_divergence, "_BYTES_TOGETHER", 50)
    rows = [*_documents(300, 2), (9_001, "the word, " * 200_000, "en", "b", None)]
    result = source_divergence.source_divergence(spark.createDataFrame(rows, DOCUMENTS), 5).collect()
    assert {(r.lang, r.source, r.part, r["item"]): (r.value, r.rank) for r in result} == _divergence(rows, 5, 50)


def test_audits_of_no_documents_are_empty(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert source_divergence.source_divergence(none).isEmpty()
    assert filter_audit.filter_interactions(none, labels).isEmpty()


def _interactions(rows: list[tuple], labels: list[tuple]) -> dict:
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first: dict[str, int] = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    found = defaultdict(Counter)
    for i, text, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < i,
        }
        removals = Counter()
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = found[lang or "", "".join(order), step]
                removed = fails[name] and not gone
                row["redundant"] += fails[name] and gone
                gone = gone or fails[name]
                row["kept"] += not gone
                row["removed"] += removed
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                row["good_lost"] += removed and i in good
                row["toxic_lost"] += removed and i in toxic
                removals[name] += removed
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                found[lang or "", "".join(order), step]["shapley"] += removals[name]
    return {key: dict(row) for key, row in found.items()}


def test_filter_interactions_equal_filtering_in_every_order(spark):
    rows = _documents(300, 3)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 400, 3)] + [(3, None, None)]
    result = filter_audit.filter_interactions(
        spark.createDataFrame(rows, DOCUMENTS).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()
    key = ("part", "filter_order", "step")
    found = {tuple(r[k] for k in key): {k: v for k, v in r.asDict().items() if k not in key} for r in result}
    assert found == _interactions(rows, labels) and len(result) == len(found)


def test_measures_of_odd_and_very_long_texts():
    for text in ["", " ", "a", " a", "a ", "A漢 A漢\v#\x1c|", "ab " * 1_000_000]:
        words = WORD.findall(text)
        expected = (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))
        assert filter_audit.measures(text.encode()) == expected
