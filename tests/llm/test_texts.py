"""Pseudonyms, benchmark leaks and text fingerprints, against brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from martwright.llm import benchmark_leaks as bl
from martwright.llm import pseudonyms as ps
from martwright.llm import text_sketches as ts
from tests.conftest import data_dir


def _luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _changed(spark, texts: list[str | None], key: str = "k") -> list[str | None]:
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r.text for r in ps.pseudonymise(df, key).orderBy("n").collect()]


# The personal values in these tests are made up.
@pytest.mark.parametrize(
    "value",
    ["4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-7713", "10.0.0.255", "2024-02-29", "31/12/1999", "12/25/1990", "123-45-6789", "+49 30 1234567", "+49 (0)30 12345678", "+33 1 23 45 67 89", "+442071234567", "anna.b7@mail.example.org"],
)
def test_valid_values_keep_their_format_and_stay_linked(spark, value):
    first, second, other = _changed(spark, [f"See {value}, then", f"({value})", f"See {value}, then"])
    new = second[1:-1]
    assert first == f"See {new}, then" == other and new != value
    if "." in value and "@" not in value:
        assert all(int(part) <= 255 for part in new.split("."))
    else:
        assert re.sub("[a-z]", "a", re.sub(r"\d", "0", new)) == re.sub("[a-z]", "a", re.sub(r"\d", "0", value))
    if value.startswith("4111"):
        assert _luhn(new.replace(" ", ""))
    assert _changed(spark, [value], "another key") != [new]


def test_what_is_not_valid_or_not_personal_stays(spark):
    texts = ["4111111111111112", "300.1.1.1", "2023-02-29", "1.2.3", "version 10.0.0.1.5", "a@b", "", None, "12345678", "x" * 200_000]
    assert _changed(spark, texts) == texts


def test_dates_are_permuted(spark):
    days = [(dt.date(1990, 1, 1) + dt.timedelta(n)).isoformat() for n in range(2000)]
    new = _changed(spark, days)
    assert len(set(new)) == len(days) and all(dt.date(1800, 1, 1) <= dt.date.fromisoformat(d) < dt.date(2200, 1, 1) for d in new)


def test_dates_with_the_month_first_are_permuted_among_themselves(spark):
    days = [d.strftime("%m/%d/%Y") for n in range(1000) if (d := dt.date(1990, 1, 1) + dt.timedelta(n)).day > 12]
    new = _changed(spark, days)
    assert len(set(new)) == len(days) and all(dt.datetime.strptime(d, "%m/%d/%Y").day > 12 for d in new)


def test_a_date_has_one_pseudonym_in_every_format(spark):
    days = [dt.date(1990, 1, 1) + dt.timedelta(n) for n in range(0, 1500, 7)]
    iso = _changed(spark, [d.isoformat() for d in days])
    assert _changed(spark, [d.strftime("%d/%m/%Y") for d in days]) == [dt.date.fromisoformat(d).strftime("%d/%m/%Y") for d in iso]
    late = [(d, new) for d, new in zip(days, iso) if d.day > 12]
    assert _changed(spark, [d.strftime("%m/%d/%Y") for d, _ in late]) == [dt.date.fromisoformat(new).strftime("%m/%d/%Y") for _, new in late]


def _plainly_permuted(value: str, key: str) -> str:
    """The keyed permutation character by character."""
    alphabets = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    for turn in range(8):
        moves = [(i + turn) % 2 == 0 for i in range(1, len(value) + 1)]
        others = "".join("?" if m else c for m, c in zip(moves, value))
        digest = hashlib.sha256(f"{key}|{turn}|{others}".encode()).hexdigest()
        new = ""
        for i, (m, c) in enumerate(zip(moves, value), 1):
            own = next((a for a in alphabets if c in a), None)
            at = i % 32 * 2
            new += own[(own.index(c) + int(digest[at : at + 2], 16)) % len(own)] if m and own else c
        value = new
    return value


def test_permutation_equals_its_definition(spark):
    values = ["0", "12345678", "anna.B7", "x" * 70, "9-9", "Ünï42"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.p for r in df.select(ps.permuted(F.col("v"), "k").alias("p")).collect()] == [_plainly_permuted(v, "k") for v in values]


def test_key_comes_from_the_session_or_is_random(spark):
    assert ps.pseudonym_key(spark) != ps.pseudonym_key(spark)
    spark.conf.set(ps.KEY_SETTING, "made up")
    try:
        assert ps.pseudonym_key(spark) == "made up"
    finally:
        spark.conf.unset(ps.KEY_SETTING)


def test_short_numbers_are_permuted(spark):
    found = spark.range(1000).select(ps.permuted(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("v")).distinct()
    assert found.count() == 1000


def test_length_column_follows_the_text(spark):
    df = spark.createDataFrame([("at 1.2.3.4", 10, 1), ("a", None, 2)], "text string, n_chars long, found int")
    rows = ps.pseudonymise(df, "k").collect()
    assert rows[0].n_chars == len(rows[0].text) and rows[1].n_chars is None and rows[1].found == 2


def test_leaked_items_equal_a_search_for_their_words(spark):
    folder = data_dir("sf0.01")
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    words = lambda text: f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "
    texts, wanted = [(r.doc_id, words(r.text)) for r in documents.collect()], [(r.item_id, words(r.text)) for r in items.collect()]
    found = {(r.doc_id, r.item_id) for r in bl.benchmark_leaks(documents, items).collect()}
    assert found == {(d, i) for d, text in texts for i, item in wanted if item in text} and found


def test_exchanged_values_must_be_consistent(spark):
    item = "If Tom buys 12 apples for 3.50 dollars and Tom sells 5 apples to Mary Smith, how many apples has he left then?"
    documents = [
        (1, f"Start. {item}"),
        (2, "Well, if Ann buys 17 apples for 2 euros and Ann sells 9 apples to Lucy Brown, how many apples has he left then? Yes."),
        (3, "If Ann buys 17 apples for 2 euros and Bob sells 9 apples to Lucy Brown, how many apples has he left then?"),
        (4, "how many apples has he left then? No one knows."),
        (5, None),
        (None, item),
    ]
    found = bl.benchmark_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


# The questions and their copies are made up.
@pytest.mark.parametrize(
    "item, document, held",
    [
        ("What is the capital of France?", "Question: What is the capital of France?", True),
        ("What is the capital of France?", "so what is the\n capital of france", True),
        ("What is the capital of France?", "Paris is the capital of France.", False),
        ("2 4 6 8 10", "Lottery: 7 19 33 40 41 were drawn", False),
        ("2 4 6 8 10", "Count 2 4 6 8 10 aloud", True),
        ("Paris Rome Berlin Madrid Vienna", "Guests: Anna, Peter, Maria, Lucas, Clara.", False),
        ("Tom has 3 apples. Tom buys 5 more. How many apples does Tom have?", "Ann has 4 apples. Ann buys 9 more. How many apples does Ann have?", True),
        ("He told Mary that  Tom left for the old town.", "He told Lucy that\nBob left for the old town.", True),
        ("A box has 5 pens and a bag has 5 nuts, so what do they hold together?", "A box has 7 pens and a bag has 9 nuts, so what do they hold together?", True),
        (
            "Tom walks to the mill by the old river and then back over the long bridge, where Tom meets a friend who sells bread",
            "Tom walks to the mill by the old river and then back over the long bridge, where Tim meets a friend who sells bread",
            False,
        ),
        (
            "Tom walks to the mill by the old river and then back over the long bridge, past the church and the school to the shop, where Tom meets a friend who sells bread",
            "Tom walks to the mill by the old river and then back over the long bridge, past the church and the school to the shop, where Tim meets a friend who sells bread",
            True,
        ),
    ],
)
def test_copies_are_found_however_values_are_written(spark, item, document, held):
    found = bl.benchmark_leaks(spark.createDataFrame([(1, document)], "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert found.count() == held


def test_no_documents_or_items(spark):
    documents, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert bl.benchmark_leaks(documents, items).count() == 0


def test_likeness_estimates_common_shingles(spark):
    rnd, rows = random.Random(5), []
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    for size in (10, 60, 200, 1000):
        for _ in range(15):
            a = [f"w{rnd.randrange(10**6)}" for _ in range(size)]
            cut = rnd.randrange(size)
            b = [f"v{rnd.randrange(10**6)}" for _ in range(cut)] + a[cut:]
            common, all_ = shingles(a) & shingles(b), shingles(a) | shingles(b)
            rows.append((" ".join(a), " ".join(b), len(common) / len(all_)))
    near = ts.likeness(ts.text_sketch(F.col("a")), ts.text_sketch(F.col("b")))
    errors = [r.near - r.share for r in spark.createDataFrame(rows, "a string, b string, share double").withColumn("near", near).collect()]
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.25


def test_fingerprints_of_equal_short_and_missing_texts(spark):
    texts = ["one two", "one two", "one", "", None, " \n"]
    prints = [r.s for r in spark.createDataFrame([(t,) for t in texts], "t string").select(ts.text_sketch(F.col("t")).alias("s")).collect()]
    assert prints[0] == prints[1] != prints[2] and prints[3:] == ["", "", ""]
    assert len(prints[0]) == ts.BINS
    a, b = F.lit(prints[0]), F.lit("")
    assert spark.range(1).select(ts.likeness(a, a), ts.likeness(a, b), ts.likeness(b, b)).first()[:] == (1.0, 0.0, 1.0)
