"""Calendar and clock dimensions: sizes, named edge days and clock rows."""

from __future__ import annotations

import datetime as dt

import pytest

from martwright.plans.calendar import dim_date, dim_time


@pytest.fixture(scope="module")
def calendar_rows(spark):
    rows = dim_date(spark).collect()
    return {r["Date"]: r for r in rows}


def test_default_calendar_size_and_holidays(spark, calendar_rows):
    assert len(calendar_rows) == 3653 + 1
    assert sum(1 for r in calendar_rows.values() if r["Holiday_name_en"]) == 60
    keys = [r["Date_SK"] for r in calendar_rows.values()]
    assert len(set(keys)) == len(keys)


def test_other_range_size(spark):
    rows = dim_date(spark, dt.date(1995, 1, 1), dt.date(2003, 1, 1)).collect()
    assert len(rows) == 2922 + 1
    assert sum(1 for r in rows if r["Holiday_name_en"]) == 48
    last = next(r for r in rows if r["Date"] == dt.date(2000, 12, 31))
    assert (last["DaySuffix"], last["DayOfWeek"], last["DOWInMonth"], last["WeekOfYear"], last["WeekOfMonth"]) == (
        "31st", "Sunday", 5, 54, 6
    )


@pytest.mark.parametrize(
    "day, suffix, weekday, dow_in_month, week_of_year, week_of_month, holiday",
    [
        (dt.date(2016, 1, 2), "2nd", "Saturday", 1, 1, 1, None),
        (dt.date(2016, 1, 3), "3rd", "Sunday", 1, 2, 2, None),
        (dt.date(2016, 2, 29), "29th", "Monday", 5, 10, 5, None),
        (dt.date(2017, 1, 1), "1st", "Sunday", 1, 1, 1, "New Year's Day"),
        (dt.date(2018, 3, 13), "13th", "Tuesday", 2, 11, 3, None),
        (dt.date(2018, 11, 22), "22nd", "Thursday", 4, 47, 4, "Thanksgiving Day"),
        (dt.date(2018, 11, 29), "29th", "Thursday", 5, 48, 5, None),
        (dt.date(2024, 12, 31), "31st", "Tuesday", 5, 53, 5, None),
    ],
)
def test_edge_days(calendar_rows, day, suffix, weekday, dow_in_month, week_of_year, week_of_month, holiday):
    r = calendar_rows[day]
    assert r["Date_SK"] == int(day.strftime("%Y%m%d"))
    assert (r["DaySuffix"], r["DayOfWeek"], r["DOWInMonth"], r["WeekOfYear"], r["WeekOfMonth"]) == (
        suffix, weekday, dow_in_month, week_of_year, week_of_month
    )
    assert r["Holiday_name_en"] == holiday
    assert r["StandardDate"] == day.strftime("%m/%d/%Y")


def test_unknown_member(calendar_rows):
    r = calendar_rows[dt.date(1900, 1, 1)]
    assert r["Date_SK"] == -1
    assert (r["Day"], r["DaySuffix"], r["DayOfWeek"], r["Month"], r["MonthName"], r["Year"], r["StandardDate"]) == (
        "01", "1st", "N/A", "01", "N/A", "1900", "N/A"
    )
    assert r["Holiday_name_en"] is None and r["Quarter"] == 0 and r["QuarterName"] == "N/A"


def test_quarter_names(calendar_rows):
    names = {r["Quarter"]: r["QuarterName"] for r in calendar_rows.values() if r["Date_SK"] != -1}
    assert names == {1: "First", 2: "Second", 3: "Third", 4: "Fourth"}


def test_clock(spark):
    rows = {r["Time_SK"]: r for r in dim_time(spark).collect()}
    assert len(rows) == 86400
    expected = {
        1: ("00:00:00", "12", "00", "12:00:00 AM"),
        3601: ("01:00:00", "01", "01", "01:00:00 AM"),
        43201: ("12:00:00", "12", "12", "12:00:00 PM"),
        86400: ("23:59:59", "11", "23", "11:59:59 PM"),
    }
    for key, (time, hour, military, standard) in expected.items():
        r = rows[key]
        assert (r["Time"], r["Hour"], r["MilitaryHour"], r["StandardTime"]) == (time, hour, military, standard)
