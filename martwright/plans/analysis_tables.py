"""The nightly refresh of analyses that readers query as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.profiling import union_all
from martwright.plans import analytics, warehouse
from martwright.plans.model import PublishedWarehouse
from martwright.session import new_scratch_path
from martwright.sources.store import TableStore

ANALYSES = {
    analytics.delivery_performance_by_state: "item_rows",
    analytics.seller_scorecard: "item_rows",
    analytics.freight_share_by_route: "item_rows",
    analytics.delivery_days_by_distance: "item_rows",
    analytics.hourly_purchase_profile: "item_rows",
    analytics.holiday_sales: "item_rows",
    analytics.review_score_by_delay: "reviews",
    analytics.category_revenue_growth: "revenue",
    analytics.top_sellers_per_state: "revenue",
    warehouse.customer_state_moves: "changes",
}
"""Each analysis with the column whose sum tells whether it is complete."""


def refresh_analysis_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, analysis_dir: str | None = None) -> DataFrame:
    """Compute the ten analyses from the warehouse published in
    ``warehouse_dir`` and publish them together as tables in ``analysis_dir``.

    All read the warehouse as of its latest run, also if another is published
    meanwhile, and none reads raw extracts. Without a ``warehouse_dir`` one is
    published first. Returns each table's rows and the sum of its main measure.
    """
    if warehouse_dir is None:
        warehouse_dir = new_scratch_path(spark, "warehouse")
        warehouse.warehouse_load_run(spark, data_dir, warehouse_dir)
    published = PublishedWarehouse(spark, warehouse_dir)
    store = TableStore(spark, analysis_dir or new_scratch_path(spark, "analyses"))
    store.publish({job.__name__: job(spark, data_dir, warehouse_dir=published) for job in ANALYSES})
    return union_all(
        [
            store.read(job.__name__).agg(F.count("*").alias("row_count"), F.coalesce(F.sum(measure).cast("double"), F.lit(0.0)).alias("total"))
            .select(F.lit(job.__name__).alias("analysis"), "*")
            for job, measure in ANALYSES.items()
        ]
    )
