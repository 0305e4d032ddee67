"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value is permuted by a keyed Feistel network within its own format, so equal
values get equal pseudonyms in every document and different ones stay
different. Only valid values change: card numbers with a right check digit
(the pseudonym has one too), dates of the calendar, network addresses with
parts up to 255, telephone numbers with a country code or of the North American
shape, social security numbers, and the part before the @ of mail addresses.

All of it is Spark SQL expressions: a text is cut at its matches and put
together again, so everything else in it stays as it was.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.expressions import let

_BEFORE, _AFTER = r"(?<![\p{L}\p{N}_.+-])", r"(?![\p{L}\p{N}_]|[.-]\p{N})"
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = _BEFORE + r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}" + _AFTER
DATE = _BEFORE + r"(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})" + _AFTER
SOCIAL = _BEFORE + r"\d{3}-\d\d-\d{4}" + _AFTER
PHONE = r"(?<![\p{L}\p{N}_.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _AFTER
INTERNATIONAL = r"(?<![\p{L}\p{N}_.-])\+[1-9](?:[ ./-]?(?:\(\d{1,4}\) ?)?\d){7,14}" + _AFTER
CARD = _BEFORE + r"\d(?:[ -]?\d){12,18}" + _AFTER
PRIVATE = "|".join((MAIL, ADDRESS, DATE, SOCIAL, PHONE, INTERNATIONAL, CARD))
#: Country codes have one digit, two if they start like these, or three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROUNDS = 8
#: The calendar repeats after 400 years, 146,097 = 189 * 773 days.
_FIRST_DAY, _LEFT, _RIGHT = "1800-01-01", 189, 773
#: A date moves on until its day is on the right side of the 12th; that it still
#: is not after so many moves has a chance below 1e-13.
_MOVES = 63

KEY_SETTING = "spark.martwright.pseudonymKey"


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key in the session's setting ``spark.martwright.pseudonymKey``.
    Without one it is made at random: nobody can undo the pseudonyms then, and
    those of another run differ."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _noise(digest: Column, place: Column) -> Column:
    """The byte of a hexadecimal digest that belongs to a place."""
    return F.conv(F.substring(digest, (place % 32) * 2 + F.lit(1), F.lit(2)), 16, 10).cast("int")


def permuted(value: Column, key: str, alphabets: tuple[str, ...] = (_DIGITS, _SMALL, _LARGE)) -> Column:
    """A keyed permutation of a string's characters, each within its own
    alphabet; characters of no alphabet stay. Odd and even places take turns:
    those of one kind move by amounts that depend on those of the other."""

    def turn(text: Column, number: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(text))
        moves = lambda i: (i + number) % 2 == 0
        others = F.array_join(F.transform(places, lambda i: F.when(moves(i), F.lit("?")).otherwise(F.substring(text, i, F.lit(1)))), "")

        def moved(digest: Column) -> Column:
            def one(i: Column) -> Column:
                char = F.substring(text, i, F.lit(1))
                new = char
                for alphabet in alphabets:
                    at = F.instr(F.lit(alphabet), char)
                    to = (at - 1 + _noise(digest, i)) % len(alphabet) + 1
                    new = F.when(at > 0, F.substring(F.lit(alphabet), to, F.lit(1))).otherwise(new)
                return F.when(moves(i), new).otherwise(char)

            return F.array_join(F.transform(places, one), "")

        return let(F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), others), 256), moved)

    rounds = F.array(*[F.lit(r) for r in range(_ROUNDS)])
    return F.when(F.length(value) > 0, F.aggregate(rounds, value, turn)).otherwise(value)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    one = lambda i: F.when(
        F.substring(form, i, F.lit(1)).between("0", "9"),
        F.substring(digits, F.length(_digits(F.substring(form, F.lit(1), i))), F.lit(1)),
    ).otherwise(F.substring(form, i, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), one), "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a number."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when((F.length(digits) - i) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b)


def _card(text: Column, key: str) -> Column:
    def changed(digits: Column) -> Column:
        body = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, (_DIGITS,))
        full = let(body, lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(_check_sum(digits) % 10 == 0, _refilled(text, full)).otherwise(text)

    return let(_digits(text), changed)


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    packed = F.array_join(F.transform(parts, lambda p: F.lower(F.lpad(F.hex(p), 2, "0"))), "")
    byte = lambda h, i: F.conv(F.substring(h, 2 * i + 1, 2), 16, 10)
    spread = let(permuted(packed, key, (_HEX,)), lambda h: F.concat_ws(".", *[byte(h, i) for i in range(4)]))
    return F.when(F.forall(parts, lambda p: p <= 255), spread).otherwise(text)


def _date(text: Column, key: str) -> Column:
    """Day before month, or month before day where only that is a date."""
    iso = F.substring(text, 5, 1) == "-"
    read = lambda form: F.try_to_timestamp(F.translate(text, "/", "."), F.lit(form))
    month_first = ~iso & (F.substring(text, 4, 2) > "12")
    day = F.when(iso, F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).when(month_first, read("MM.dd.yyyy")).otherwise(read("dd.MM.yyyy"))
    number = F.datediff(day.cast("date"), F.lit(_FIRST_DAY).cast("date"))
    state = F.struct(F.floor(number / _RIGHT).cast("int").alias("a"), (number % _RIGHT).alias("b"))

    def turn(s: Column, r: Column) -> Column:
        noise = lambda part: F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), r.cast("string"), part.cast("string")), 256), 1, 7), 16, 10).cast("int")
        left = F.struct(((s["a"] + noise(s["b"])) % _LEFT).alias("a"), s["b"].alias("b"))
        right = F.struct(s["a"].alias("a"), ((s["b"] + noise(s["a"])) % _RIGHT).alias("b"))
        return F.when(r % 2 == 0, left).otherwise(right)

    date = lambda s: F.date_add(F.lit(_FIRST_DAY).cast("date"), s["a"] * _RIGHT + s["b"])
    # Only days after the 12th show that the month comes first. They are permuted
    # among themselves, as are the others, so that a date has one pseudonym in
    # every format and its format can be told from the pseudonym too.
    whole = lambda s: F.aggregate(F.array(*[F.lit(r) for r in range(_ROUNDS)]), s, turn)
    late = lambda d: F.dayofmonth(d) > 12
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(_MOVES)), whole(state), lambda s, _: F.when(late(date(s)) != late(day), whole(s)).otherwise(s))
    new = let(moved, date)
    mark = F.substring(text, 3, 1)
    form = lambda d, *parts: F.concat(F.date_format(d, parts[0]), mark, F.date_format(d, parts[1]), mark, F.date_format(d, parts[2]))
    shown = let(
        new,
        lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).when(month_first, form(d, "MM", "dd", "yyyy")).otherwise(form(d, "dd", "MM", "yyyy")),
    )
    return F.when(number.between(0, _LEFT * _RIGHT - 1), shown).otherwise(text)


def _phone(text: Column, key: str) -> Column:
    country = F.regexp_extract(text, COUNTRY, 0)
    rest = F.substring(text, F.length(country) + 1, F.length(text))
    return F.concat(country, _refilled(rest, permuted(_digits(rest), key, (_DIGITS,))))


def _mail(text: Column, key: str) -> Column:
    return F.concat(permuted(F.substring_index(text, "@", 1), key), F.lit("@"), F.substring_index(text, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``; an invalid value stays."""
    like = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _mail(value, key))
        .when(like(r"\d+\.\d+\.\d+\.\d+"), _address(value, key))
        .when(like(r"\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}"), _date(value, key))
        .when(like(r"\d{3}-\d\d-\d{4}"), _refilled(value, permuted(_digits(value), key, (_DIGITS,))))
        .when(~F.startswith(value, F.lit("+")) & (F.length(_digits(value)) >= 13), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every valid personal value replaced by its pseudonym."""
    found = F.transform(F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)), lambda m: pseudonym(m, key))
    between = F.split(text, PRIVATE, -1)
    joined = F.array_join(F.zip_with(between, found, lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with pseudonyms in ``text``. A missing text stays missing,
    the other columns stay as they are, but for ``n_chars``: the new text's
    number of characters, if there is such a column."""
    changed = documents.withColumn("text", pseudonymised(F.col("text"), key))
    if "n_chars" not in documents.columns:
        return changed
    return changed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
