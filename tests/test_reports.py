"""Report pages on empty and partial slices."""

from __future__ import annotations

from pyspark.sql import functions as F

from martwright.plans import reports
from tests.conftest import data_dir

PATH = data_dir("sf0.01")


def test_empty_slice_gives_zero_counts_and_null_figures(spark):
    sales = reports.sales_kpis(spark, PATH, years=[1999]).first()
    assert (sales["total_orders"], sales["distinct_orders"], sales["total_customers"]) == (0, 0, 0)
    assert sales["revenue"] is None and sales["avg_review_score"] is None
    customers = reports.customer_kpis(spark, PATH, years=[1999]).first()
    assert customers["orders_per_customer"] is None and customers["total_customers"] == 0
    delivery = reports.delivery_kpis(spark, PATH, months=[2], years=[1999]).first()
    assert delivery["avg_delivery_days"] is None and delivery["known_rows"] == 0 and delivery["total_orders"] == 0
    assert reports.top_categories_by_revenue(spark, PATH, years=[1999]).count() == 0
    assert reports.review_score_distribution(spark, PATH, years=[1999]).count() == 0


def test_month_charts_pool_the_selected_years(spark):
    pooled = {r["Month"]: r["item_rows"] for r in reports.revenue_by_month(spark, PATH, years=[2017, 2018]).collect()}
    per_year = [
        {r["Month"]: r["item_rows"] for r in reports.revenue_by_month(spark, PATH, years=[y]).collect()} for y in (2017, 2018)
    ]
    for month, rows in pooled.items():
        assert rows == sum(y.get(month, 0) for y in per_year)


def test_slices_partition_the_total(spark):
    total = reports.seller_kpis(spark, PATH).first()["revenue"]
    by_year = [reports.seller_kpis(spark, PATH, years=[y]).first()["revenue"] or 0.0 for y in range(2014, 2019)]
    assert abs(sum(by_year) - total) < 0.01
    shares = reports.orders_by_status(spark, PATH, years=[2018]).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
