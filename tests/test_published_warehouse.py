"""Reports over a published warehouse equal reports over the extracts, and
a sliced report reads only the selected fact partitions."""

from __future__ import annotations

import pytest

from martwright.plans import cubes, reports, warehouse
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.warehouse_load_run(spark, PATH, store_dir=folder).collect()
    return folder


@pytest.mark.parametrize(
    "job, params",
    [
        (reports.sales_kpis, {"years": [2018], "months": [1, 2, 3]}),
        (reports.top_categories_by_revenue, {"years": [2017]}),
        (reports.delivery_days_by_month, {"months": [11, 12]}),
        (reports.review_kpis, {"years": [2018]}),
        (reports.review_score_distribution, {}),
        (reports.top_cities_by_orders, {}),
        (cubes.reviews_cube, {}),
    ],
)
def test_published_reports_equal_reports_from_extracts(spark, published, job, params):
    assert_same_rows(rows_of(job(spark, PATH, warehouse_dir=published, **params)), rows_of(job(spark, PATH, **params)))


def test_sliced_report_prunes_fact_partitions(spark, published):
    plan = reports.revenue_by_month(spark, PATH, years=[2018], months=[5], warehouse_dir=published)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fact_year" in text
