"""Every query with reference SQL returns the rows the SQL states, over the
regular test data and over the copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from martwright.plans import analytics, baskets, complaints, cubes, planning, reconciliation, reports, source_db, stored_cubes, warehouse
from martwright.streaming import jobs as streaming_jobs
from martwright.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_over, rows_of, sql_rows
from tests.conftest import data_dir

JOBS = {}
for module in (source_db, warehouse, cubes, stored_cubes, reports, analytics, baskets, planning, complaints, reconciliation, streaming_jobs):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    expected = sql_rows(duckdb_over(path), reference_sql(name))
    actual = rows_of(JOBS[name](spark, path))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["fact_orders_full", "orders_cube", "fact_reviews_full"])
def test_salted_lookups_match_reference_sql_at_the_largest_size(spark, name):
    # At this size some sellers and products are frequent enough to be salted.
    path = data_dir("sf0.1")
    expected = sql_rows(duckdb_over(path), reference_sql(name))
    assert_same_rows(rows_of(JOBS[name](spark, path)), expected)
