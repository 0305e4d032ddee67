"""Fingerprints of texts that tell how alike two texts are.

One-permutation MinHash: every shingle of five words is hashed once, the low
bits choose one of 128 bins and each bin keeps its smallest hash. An empty bin
takes over the value of a filled one, chosen by a hash of both bins' numbers,
so that two texts with the same filled bins choose alike. Of each value four
bits are kept, one hexadecimal digit a bin; that digits also agree by chance
once in sixteen times is taken off the likeness.

All of it is Spark SQL expressions within one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.expressions import let

BINS, BIN_BITS, DIGIT_BITS = 128, 7, 4


def _shingle_hashes(text: Column, words: int) -> Column:
    """The bin of each shingle in the high bits, the rest of its hash below."""

    def placed(hash_: Column) -> Column:
        return F.shiftleft(hash_.bitwiseAND(BINS - 1), 63 - BIN_BITS).bitwiseOR(F.shiftrightunsigned(hash_, BIN_BITS + 1))

    def hashes(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - words + 1, F.lit(1)))
        return F.transform(starts, lambda i: placed(F.xxhash64(F.slice(parts, i, words))))

    return let(F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0)), lambda p: F.when(F.size(p) > 0, hashes(p)).otherwise(F.array().cast("array<bigint>")))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 63 - BIN_BITS).cast("int")


def _digit(number: Column) -> Column:
    return F.substring(F.lit("0123456789abcdef"), number.bitwiseAND(15).cast("int") + 1, F.lit(1))


def text_sketch(text: Column, words: int = 5) -> Column:
    """The fingerprint of a text: 128 hexadecimal digits, or the empty string
    for a text without words or a missing one. A text of fewer than ``words``
    words is one shingle. Equal texts have equal fingerprints."""

    def sketch(least: Column) -> Column:
        def borrowed(number: Column) -> Column:
            # The chosen bin is that of the smallest hash; its digit rides along.
            offers = F.transform(least, lambda v: F.hash(number, _bin(v)).bitwiseAND(~15).bitwiseOR(v.bitwiseAND(15).cast("int")))
            return _digit(F.array_min(offers))

        def gap(first: Column, last: Column) -> Column:
            return F.when(first <= last, F.array_join(F.transform(F.sequence(first, last), borrowed), "")).otherwise("")

        def own(value: Column, place: Column) -> Column:
            following = F.coalesce(_bin(F.get(least, place + 1)), F.lit(BINS))
            return F.concat(_digit(value), gap(_bin(value) + 1, following - 1))

        return F.when(F.size(least) > 0, F.concat(gap(F.lit(0), _bin(least[0]) - 1), F.array_join(F.transform(least, own), ""))).otherwise("")

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(ordered, i - 1))))

    hashes = F.sort_array(_shingle_hashes(F.coalesce(text, F.lit("")), words))
    return let(let(hashes, smallest), sketch)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common shingles of two texts, from their
    fingerprints: 0 to 1. Two texts without words are alike, one without words
    is unlike any other."""
    equal = F.aggregate(
        F.sequence(F.lit(1), F.lit(BINS)),
        F.lit(0),
        lambda n, i: n + (F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))).cast("int"),
    )
    chance = 1 / 2**DIGIT_BITS
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance)))
