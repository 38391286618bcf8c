"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import os

import pytest

from pricelens.plans import demand_jobs, pricing_jobs, sales_reports
from tests.compare import assert_same_rows

JOBS = [sales_reports.price_distribution_by_category, sales_reports.customer_revenue_percent,
        sales_reports.avg_price_trend, demand_jobs.product_key_map, pricing_jobs.optimization_baseline,
        pricing_jobs.price_optimization_exact, pricing_jobs.optimized_prices, demand_jobs.linear_demand_models]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_with_other_partition_counts(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, data_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = job(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, rel=1e-9, abs_tol=1e-9)
