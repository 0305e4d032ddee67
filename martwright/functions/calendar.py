"""Calendar and clock expressions.

Weeks follow the US convention: they start on Sunday and 1 January is always
in week 1 (Spark's ``weekofyear`` is ISO and differs on many days). Names are
English.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder date that missing or not-applicable timestamps resolve to.
SENTINEL_DATE = dt.date(1900, 1, 1)
SENTINEL_TIMESTAMP = dt.datetime(1900, 1, 1, 0, 0, 0)
UNKNOWN_DATE_KEY = -1

# Quarter names by quarter number 1 to 4.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]

# Named holidays: fixed month and day, and (month, weekday, n) for the nth
# weekday of a month (weekday as Spark's dayofweek, Sunday = 1).
FIXED_HOLIDAYS = [
    ("01", "01", "New Year's Day"),
    ("02", "14", "Valentine's Day"),
    ("07", "04", "Independence Day"),
    ("10", "31", "Halloween"),
    ("12", "25", "Christmas Day"),
]
NTH_WEEKDAY_HOLIDAYS = [
    (11, 5, 4, "Thanksgiving Day"),
]


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an int, from a date or timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column) -> Column:
    """Seconds since midnight + 1: the clock dimension's key of a timestamp."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts) + 1).cast("int")


def clock_text(ts: Column) -> Column:
    """Whole-second time of day as ``HH:mm:ss``."""
    return F.date_format(ts, "HH:mm:ss")


def two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def day_suffix(day: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 11th, 21st."""
    last = day % 10
    suffix = (
        F.when(day.isin(11, 12, 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(day.cast("string"), suffix)


def week_of_year(d: Column) -> Column:
    """Sunday-start week of the year; the week holding 1 January is week 1."""
    return F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7).cast("int") + 1


def week_of_month(d: Column) -> Column:
    """Sunday-start week of the month; the week holding the 1st is week 1."""
    return F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7).cast("int") + 1


def weekday_in_month(d: Column) -> Column:
    """n for the nth such weekday of its month (the 3rd Tuesday gives 3)."""
    return F.floor((F.dayofmonth(d) - 1) / 7).cast("int") + 1


def quarter_name(q: Column) -> Column:
    expr = F.lit(None).cast("string")
    for number, name in enumerate(QUARTER_NAMES, start=1):
        expr = F.when(q == number, F.lit(name)).otherwise(expr)
    return expr


def holiday_name(d: Column) -> Column:
    """Name of the holiday falling on a date, else NULL. Later rules win."""
    month = two_digits(F.month(d))
    day = two_digits(F.dayofmonth(d))
    expr = F.lit(None).cast("string")
    for m, dd, name in FIXED_HOLIDAYS:
        expr = F.when((month == m) & (day == dd), F.lit(name)).otherwise(expr)
    for m, weekday, n, name in NTH_WEEKDAY_HOLIDAYS:
        hit = (F.month(d) == m) & (F.dayofweek(d) == weekday) & (weekday_in_month(d) == n)
        expr = F.when(hit, F.lit(name)).otherwise(expr)
    return expr


def twelve_hour(hour: Column) -> Column:
    """12-hour clock hour: 0 gives 12, 13 gives 1."""
    return ((hour + 11) % 12) + 1


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")
