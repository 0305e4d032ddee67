"""Calendar and clock dimensions, generated with ``spark.range``.

Both are small and of fixed size (one row per day of the configured range,
one row per second of a day), so facts join them by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import calendar as cal
from martwright.sources.extracts import conform_schema
from martwright.sources.schemas import DIM_DATE, DIM_TIME

DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end)`` as column ``Date``."""
    days = (end - start).days
    return spark.range(days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("Date")
    )


def date_attributes(days: DataFrame) -> DataFrame:
    """The calendar's descriptive columns for each ``Date``."""
    d = F.col("Date")
    day, month, year = F.dayofmonth(d), F.month(d), F.year(d)
    return days.select(
        cal.date_key(d).alias("Date_SK"),
        d,
        cal.two_digits(day).alias("Day"),
        cal.day_suffix(day).alias("DaySuffix"),
        F.date_format(d, "EEEE").alias("DayOfWeek"),
        cal.weekday_in_month(d).alias("DOWInMonth"),
        F.dayofyear(d).alias("DayOfYear"),
        cal.week_of_year(d).alias("WeekOfYear"),
        cal.week_of_month(d).alias("WeekOfMonth"),
        cal.two_digits(month).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.quarter(d).alias("Quarter"),
        cal.quarter_name(F.quarter(d)).alias("QuarterName"),
        year.cast("string").alias("Year"),
        F.concat_ws("/", cal.two_digits(month), cal.two_digits(day), year.cast("string")).alias("StandardDate"),
        cal.holiday_name(d).alias("Holiday_name_en"),
    )


def unknown_date(spark: SparkSession) -> DataFrame:
    """The member that missing dates resolve to: key -1, 1900-01-01."""
    row = (
        cal.UNKNOWN_DATE_KEY, cal.SENTINEL_DATE, "01", "1st", "N/A", 0, 0, 0, 0,
        "01", "N/A", 0, "N/A", "1900", "N/A", None,
    )
    return spark.createDataFrame([row], DIM_DATE)


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """The calendar dimension over ``[start, end)`` plus the unknown member."""
    days = conform_schema(date_attributes(date_spine(spark, start, end)), DIM_DATE)
    return days.unionByName(unknown_date(spark))


def calendar_differences(calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of ``calendar`` that differ from Python's own calendar over
    ``[start, end)``, and days that either lacks. The range is a setting, some
    hundred days a year, so the days are listed here."""
    fixed = {(1, 1): "New Year's Day", (2, 14): "Valentine's Day", (7, 4): "Independence Day", (10, 31): "Halloween", (12, 25): "Christmas Day"}
    rows = []
    for n in range((end - start).days):
        day = start + dt.timedelta(n)
        thanksgiving = day.month == 11 and day.weekday() == 3 and 22 <= day.day <= 28
        first_weekday = day.replace(month=1, day=1).isoweekday() % 7
        rows.append(
            (
                int(day.strftime("%Y%m%d")),
                day,
                day.strftime("%A"),
                int(day.strftime("%j")),
                (day.timetuple().tm_yday - 1 + first_weekday) // 7 + 1,
                day.strftime("%B"),
                day.strftime("%m/%d/") + str(day.year),
                "Thanksgiving Day" if thanksgiving else fixed.get((day.month, day.day)),
            )
        )
    fields = ["Date_SK", "Date", "DayOfWeek", "DayOfYear", "WeekOfYear", "MonthName", "StandardDate", "Holiday_name_en"]
    expected = calendar.sparkSession.createDataFrame(rows, ", ".join(f"{f} {DIM_DATE[f].dataType.simpleString()}" for f in fields))
    actual = calendar.where(F.col("Date_SK") != cal.UNKNOWN_DATE_KEY).select(*fields)
    return actual.exceptAll(expected).unionByName(expected.exceptAll(actual))


def dim_time(spark: SparkSession) -> DataFrame:
    """The clock dimension: 86,400 rows, ``Time_SK`` = second of the day + 1."""
    s = F.col("id")
    hour, minute, second = F.floor(s / 3600), F.floor(s / 60) % 60, s % 60
    hh = cal.two_digits(cal.twelve_hour(hour))
    ampm = F.when(hour >= 12, F.lit("PM")).otherwise(F.lit("AM"))
    clock = spark.range(86400, numPartitions=1).select(
        (s + 1).alias("Time_SK"),
        F.concat_ws(":", cal.two_digits(hour), cal.two_digits(minute), cal.two_digits(second)).alias("Time"),
        hh.alias("Hour"),
        cal.two_digits(hour).alias("MilitaryHour"),
        cal.two_digits(minute).alias("Minute"),
        cal.two_digits(second).alias("Second"),
        ampm.alias("AmPm"),
        F.concat(F.concat_ws(":", hh, cal.two_digits(minute), cal.two_digits(second)), F.lit(" "), ampm).alias(
            "StandardTime"
        ),
    )
    return conform_schema(clock, DIM_TIME)
