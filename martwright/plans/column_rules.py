"""What the columns of the warehouse tables may hold, derived from their
declared schemas: which may be missing, how long texts may be, and which whole
numbers are small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.integrity import count_violations
from martwright.operators.profiling import union_all
from martwright.sources.schemas import WAREHOUSE_TABLES

OPTIONAL = {
    "Dim_Date": {"StandardDate", "Holiday_name_en"},
    "Dim_Time": {"StandardTime"},
    "Fact_orders": {"price", "freight_value", "order_status"},
}
"""Columns that may be missing in the tables where most must not; in the other
tables only the row's own keys must be there."""

OWN_KEYS = {
    "Dim_product": {"productID_SK", "productID_BK"},
    "Dim_seller": {"sellerID_SK", "sellerID_BK"},
    "Dim_customer": {"customerID_SK", "customerID_BK"},
    "Dim_order_payments": {"paymentID_SK"},
    "Fact_reviews": {"reviewID_SK"},
}

USUAL_LENGTH = 50
LENGTHS = {
    "Day": 2,
    "Month": 2,
    "Hour": 2,
    "MilitaryHour": 2,
    "Minute": 2,
    "Second": 2,
    "AmPm": 2,
    "DaySuffix": 4,
    "Year": 4,
    "QuarterName": 6,
    "DayOfWeek": 9,
    "MonthName": 9,
    "StandardDate": 10,
    "StandardTime": 11,
}
UNLIMITED = {"Time"}


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """The rules of a warehouse table: column, rule and what breaks it. A
    missing value breaks only ``not_null``."""
    rules = []
    for field in WAREHOUSE_TABLES[table].fields:
        name, value = field.name, F.col(field.name)
        if name in OWN_KEYS.get(table, ()) or table in OPTIONAL and name not in OPTIONAL[table]:
            rules.append((name, "not_null", value.isNull()))
        if isinstance(field.dataType, T.StringType) and name not in UNLIMITED:
            rules.append((name, "max_length", F.coalesce(F.char_length(value) > LENGTHS.get(name, USUAL_LENGTH), F.lit(False))))
        if isinstance(field.dataType, T.ShortType):
            rules.append((name, "range_0_255", F.coalesce(~value.between(0, 255), F.lit(False))))
    return rules


def column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each table, column and rule with the number of rows that
    break it. Each table is read once."""
    return union_all([count_violations(df, name, column_rules(name)) for name, df in tables.items()])
