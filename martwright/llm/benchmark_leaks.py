"""Find benchmark items in documents, also when numbers, names or units were
exchanged.

A text becomes a template: numbers, units after a number and capitalised words
turn into placeholders, wherever they stand; only function words, which start
many sentences, stay words. A window needs two plain words to count as a
template, since five numbers or names alone match any others. Every window of five words is hashed as template
and as plain lower-case text and joined with the windows of the benchmark
items, so verbatim text matches however it is written. Matching windows that
run in parallel form a passage; in it, a name or unit of the item must stand
for one of the document throughout, or the windows that hold it count only
where they are verbatim. Equal numbers may stand for different ones, as they
often count different things. A document holds an item if such passages cover
at least 80 % of the item's windows.

All of it is Spark SQL expressions. Only windows that match leave the scan when
the benchmark is small enough for Spark to broadcast; otherwise both sides are
shuffled by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.expressions import let
from martwright.operators.keys import materialize

#: Units of length, mass, volume, time, data, money and shares.
UNITS = (
    "mm cm dm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg t oz lb lbs gram grams pound pounds ton tons ml cl l liter liters litre litres gallon gallons "
    "ms s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "b kb mb gb tb usd eur gbp cent cents dollar dollars euro euros percent degrees mph kmh"
).split()

#: Words that are no names, though capitalised at the start of a sentence:
#: English, German, French and Spanish.
FUNCTION_WORDS = (
    "a about after all also although an and any are as at because been before between both but by can could did do does "
    "during each either every few find for from given had has have he her here his how however if in into is it its let "
    "many more most much my no not now of on once one only or other our over she should since so some such than that the "
    "their then there these they this those through thus to under until up was we were what when where whether which "
    "while who whom whose why with within without would yes you your "
    "aber alle als am an auf aus bei bis da das dass dem den der des die diese dieser dieses doch du durch ein eine einem "
    "einen einer er es für hat ich ihr im ist jede jeder jedes kann man mit nach nicht nur ob oder ohne seine sie sind so "
    "um und unter von vor wann warum was welche welcher welches wenn wer werden wie wieviel wird wir wo zu zum zur "
    "au aux avec avant ce cela ces cet cette chaque combien comme comment dans de depuis des donc du elle elles en entre "
    "est et il ils je la le les leur lorsque mais ne nous on où par pas pour pourquoi quand que quel quelle quelles quels "
    "qui quoi sans se ses si son sont sous sur un une vous à "
    "al antes aunque cada como con cuando cuál cuáles cuánta cuántas cuánto cuántos cómo cuándo del desde después donde "
    "dónde el ella ellas ellos era es esa ese esta estas este esto estos están está hasta hay las lo los más muy no nos "
    "para pero por porque qué quién según ser si sin sobre su sus también tiene una unas unos y ya"
).split()

# One private character before a word marks it as a number, a name or a unit.
_NUMBER, _NAME, _UNIT, _END = "\ue000", "\ue001", "\ue002", "\ue003"
_WORD = f"{_NUMBER}\\p{{N}}+(?:[.,]\\p{{N}}+)*|[{_NAME}{_UNIT}]?[\\p{{L}}\\p{{M}}\\p{{N}}]+"
_CAPITALISED = (
    f"(?=\\p{{Lu}})(?<![\\p{{L}}\\p{{M}}\\p{{N}}{_UNIT}])"
    f"(?!(?:{'|'.join(sorted({w.capitalize() for w in FUNCTION_WORDS}))})(?![\\p{{L}}\\p{{M}}\\p{{N}}]))\\p{{Lu}}\\p{{M}}*\\p{{Ll}}"
)


def _marked(word: Column) -> Column:
    return (word >= _NUMBER) & (word < _END)


def marked_words(text: Column) -> Column:
    """The lower-case words of a text, values marked by their kind."""
    numbers = F.regexp_replace(text, r"\p{N}(?<![\p{L}\p{N}]\p{N})\p{N}*(?:[.,]\p{N}+)*", f"{_NUMBER}$0")
    units = F.regexp_replace(numbers, f"(?i)({_NUMBER}[\\p{{N}}.,]*\\p{{N}}) ?({'|'.join(UNITS)})(?![\\p{{L}}\\p{{N}}])", f"$1 {_UNIT}$2")
    names = F.regexp_replace(units, _CAPITALISED, f"{_NAME}$0")
    return F.regexp_extract_all(F.lower(names), F.lit(_WORD), F.lit(0))


def template_windows(texts: DataFrame, key: str, length: int = 5) -> DataFrame:
    """One or two rows per window of ``length`` words: ``key``, ``place``,
    ``window`` (a hash), ``n_windows`` of the text, and ``words``, those
    behind the template. Every window has a row for its plain words, with
    ``words`` missing, and one with placeholders beside two other words has a
    second row for its template. A shorter text has one window, one without
    words (or missing) none."""

    hashes = lambda shown: F.transform("words", lambda w: F.xxhash64(F.when(_marked(w), shown(w)).otherwise(w)))
    words = texts.select(key, marked_words(F.col("text")).alias("words")).select(
        key, "words", hashes(lambda w: F.substring(w, 1, 1)).alias("template"), hashes(lambda w: F.substring(w, 2, 1 << 30)).alias("plain")
    )
    # Windows are hashed after the numbering, in compiled code.
    n_windows = F.greatest(F.size("words") - length + 1, F.lit(1))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), n_windows - 1))
    at = lambda name, k: F.get(name, F.col("place") + k)
    hashed = lambda name: F.xxhash64(*[at(name, k) for k in range(length)])
    unmarked = sum((F.when(at("template", k) == at("plain", k), 1).otherwise(0) for k in range(length)), F.lit(0))
    windows = words.select("*", F.explode(places).alias("place")).select(
        key, n_windows.alias("n_windows"), "place", hashed("template").alias("template"), hashed("plain").alias("plain"),
        F.slice("words", F.col("place") + 1, length).alias("words"), unmarked.alias("unmarked"),
    )
    forms = F.when((F.col("template") == F.col("plain")) | (F.col("unmarked") < 2), F.array("plain")).otherwise(F.array("plain", "template"))
    return windows.select("*", F.explode(forms).alias("window")).select(
        key, "n_windows", "place", "window", F.when(F.col("window") != F.col("plain"), F.col("words")).alias("words")
    )


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The benchmark items in every document: ``doc_id``, ``item_id`` and
    ``share``, the part of the item's windows found. Rows without an id or a
    text match nothing; repeated items give one row."""
    # Written first, so that Spark knows its size when it picks the join.
    items = materialize(
        template_windows(benchmark.where("item_id IS NOT NULL"), "item_id")
        .select("item_id", F.col("n_windows").alias("item_windows"), F.col("place").alias("item_place"), "window", F.col("words").alias("item_words")),
        "item-windows",
    )
    windows = template_windows(documents.where("doc_id IS NOT NULL"), "doc_id").drop("n_windows")
    none = F.array().cast("array<string>")
    # Names and units of the item with what stands for them in the document.
    pairs = F.filter(
        F.arrays_zip(F.coalesce("item_words", none).alias("of"), F.coalesce("words", none).alias("is")),
        lambda p: (p["of"] >= _NAME) & (p["of"] < _END),
    )

    def agreeing(found: Column) -> Column:
        """The places of the windows whose values each stand for one value."""
        all_pairs = F.array_distinct(F.flatten(F.transform(found, lambda w: w["pairs"])))

        def places(all_pairs: Column) -> Column:
            unclear = F.filter(all_pairs, lambda p: F.exists(all_pairs, lambda q: (q["of"] == p["of"]) & (q["is"] != p["is"])))
            clear = let(unclear, lambda u: F.filter(found, lambda w: ~F.arrays_overlap(w["pairs"], u)))
            return F.transform(clear, lambda w: w["place"])

        return let(all_pairs, places)

    passages = (
        windows.join(items, "window")
        .groupBy("doc_id", "item_id", "item_windows", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.collect_set(F.struct(F.col("item_place").alias("place"), pairs.alias("pairs"))).alias("found"))
        .select("doc_id", "item_id", "item_windows", agreeing(F.col("found")).alias("places"))
    )
    share = F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.max("item_windows")
    return passages.groupBy("doc_id", "item_id").agg(share.alias("share")).where(F.col("share") >= least)
