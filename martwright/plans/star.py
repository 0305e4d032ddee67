"""Star-schema helpers shared by cubes and reports: year/month slicing and
role-playing calendar and clock joins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import frequent_key_lists, salted_join
from martwright.plans.model import Marketplace

CALENDAR_COLUMNS = ["Date", "Year", "Quarter", "Month", "MonthName", "DayOfWeek", "Holiday_name_en"]


def as_years(years: Iterable | None) -> list[str] | None:
    return None if years is None else [str(int(y)) for y in years]


def as_months(months: Iterable | None) -> list[str] | None:
    return None if months is None else [f"{int(m):02d}" for m in months]


def calendar_role(mp: Marketplace, role: str, columns: list[str] = CALENDAR_COLUMNS) -> DataFrame:
    """The calendar under a role's names, e.g. ``purchase_Year``; broadcast
    (it has one row per day of the configured range)."""
    return F.broadcast(
        mp.dim_date.select(
            F.col("Date_SK").alias(f"{role}_date_FK"), *[F.col(c).alias(f"{role}_{c}") for c in columns]
        )
    )


def clock_role(mp: Marketplace, role: str, columns: list[str]) -> DataFrame:
    """The clock under a role's names; broadcast (86,400 rows)."""
    return F.broadcast(
        mp.dim_time.select(F.col("Time_SK").alias(f"{role}_time_FK"), *[F.col(c).alias(f"{role}_{c}") for c in columns])
    )


def slice_filter(year_col: Column, month_col: Column, years, months) -> Column:
    cond = F.lit(True)
    if years is not None:
        cond = cond & year_col.isin(as_years(years))
    if months is not None:
        cond = cond & month_col.isin(as_months(months))
    return cond


def orders_with_purchase_calendar(mp: Marketplace, years=None, months=None, fact: DataFrame | None = None) -> DataFrame:
    """Order-fact rows with their purchase calendar attributes, restricted to
    the selected years and months. The filter lands on the broadcast calendar
    and the join removes unselected fact rows in the scan stage."""
    fact = prune_year_month(mp.fact_orders if fact is None else fact, years, months)
    joined = fact.join(calendar_role(mp, "purchase"), "purchase_date_FK")
    return joined.where(slice_filter(F.col("purchase_Year"), F.col("purchase_Month"), years, months))


def reviews_with_calendar(mp: Marketplace, years=None, months=None) -> DataFrame:
    """Review-fact rows with review calendar attributes; without a slice rows
    with a NULL date key stay, with one they drop out."""
    if years is None and months is None:
        return mp.fact_reviews.join(calendar_role(mp, "review"), "review_date_FK", "left")
    fact = prune_year_month(mp.fact_reviews, years, months)
    joined = fact.join(calendar_role(mp, "review"), "review_date_FK", "left")
    return joined.where(
        F.col("review_date_FK").isNotNull() & slice_filter(F.col("review_Year"), F.col("review_Month"), years, months)
    )


def prune_year_month(fact: DataFrame, years, months) -> DataFrame:
    """Restrict a published fact to the selected partitions. A fact read
    from a warehouse run carries ``fact_year`` and ``fact_month`` partition
    columns; filtering them lets the scan skip every other partition. Facts
    without them pass unchanged (the calendar join does the selection)."""
    if "fact_year" in fact.columns and years is not None:
        fact = fact.where(F.col("fact_year").isin([int(y) for y in years]))
    if "fact_month" in fact.columns and months is not None:
        fact = fact.where(F.col("fact_month").isin([int(m) for m in months]))
    return fact


def key_date(key: Column) -> Column:
    """The date of a yyyymmdd calendar key (the unknown key -1 gives NULL)."""
    return F.when(key != -1, F.to_date(key.cast("string"), "yyyyMMdd"))


def delivery_measures(df: DataFrame) -> DataFrame:
    """Adds ``_known`` (delivered key is not -1), ``_days`` (purchase to
    delivery in calendar days) and ``_late`` (delivered after the estimate)."""
    delivered = key_date(F.col("delivered_date_FK"))
    purchased = key_date(F.col("purchase_date_FK"))
    estimated = key_date(F.col("estimated_date_FK"))
    known = F.col("delivered_date_FK") != -1
    return df.withColumns(
        {
            "_known": known,
            "_days": F.when(known, F.datediff(delivered, purchased)),
            "_late": known & (delivered > estimated),
        }
    )


def delivery_aggregates() -> list[Column]:
    return [
        F.avg("_days").alias("avg_delivery_days"),
        F.count_if(F.col("_late")).cast("long").alias("late_deliveries"),
        F.count_if(F.col("_known")).cast("long").alias("known_rows"),
    ]


def customer_business_ids(mp: Marketplace, keyed: DataFrame) -> DataFrame:
    """Distinct customer surrogate keys of ``keyed`` mapped to business ids.
    Keys are made distinct before the join, so the join moves one row per
    customer, not one per fact row."""
    keys = keyed.select("customerID_FK").distinct()
    dim = mp.customer_history.select(F.col("customerID_SK").alias("customerID_FK"), "customerID_BK")
    return keys.join(dim, "customerID_FK")


def fact_hot_keys(fact: DataFrame, fks: list[str]) -> dict[str, list]:
    """Foreign-key values frequent in a fact (one sampling job for all)."""
    return frequent_key_lists({fk: (fact, fk) for fk in fks})


def fact_lookup(
    fact: DataFrame, dim: DataFrame, fk: str, how: str = "left", hot: list | None = None
) -> DataFrame:
    """Join a fact to a dimension on foreign key ``fk``, salting the keys
    frequent in the fact so a customer, seller or product with a large share
    of rows does not land in one task. ``hot`` gives the frequent keys when
    already known (see ``fact_hot_keys``); else they are sampled from ``fact``."""
    keys = fact_hot_keys(fact, [fk])[fk] if hot is None else hot
    return salted_join(fact, dim, fk, keys, how)
