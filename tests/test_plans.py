"""Physical-plan checks: Python only in the model fit, filters and pruning reach the scan."""

from __future__ import annotations

import os

import pytest

from pricelens.plans import demand_jobs, enrichment_jobs, pricing_jobs, sales_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NO_PYTHON = [
    sales_reports.data_quality_summary, sales_reports.customer_revenue_percent, sales_reports.monthly_avg_price,
    sales_reports.price_distribution_by_category, sales_reports.top_products_by_revenue,
    sales_reports.preview_first_lines, demand_jobs.product_key_map, demand_jobs.week_calendar,
    demand_jobs.train_test_split, demand_jobs.eligible_products, pricing_jobs.optimization_baseline,
    pricing_jobs.price_caps, pricing_jobs.price_what_if, pricing_jobs.last_n_weeks_lines,
    enrichment_jobs.price_period_adjustment, enrichment_jobs.demand_factor_adjustment,
    enrichment_jobs.inflation_adjusted_prices, enrichment_jobs.line_economics_check,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_outside_the_model_fit(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_model_fit_is_the_only_python_step_and_needs_no_extra_shuffle(spark, sf0001):
    plan = _plan(demand_jobs.linear_demand_models(spark, sf0001))
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    below_fit = plan[plan.index("FlatMapGroupsInPandas"):]
    # The first exchange below the grouped fit is the product repartition the lag window also uses.
    first_exchange = below_fit[below_fit.index("Exchange"):].split("\n")[0]
    assert "REPARTITION_BY_NUM" in first_exchange, first_exchange


def test_pricing_search_runs_without_python(spark, sf0001):
    from pricelens.operators import pricing

    products = spark.createDataFrame([("a", "Pipe", 100, 10, 1000, -0.5)],
                                     "product_id string, product_category string, base_price bigint, "
                                     "units_sold bigint, revenue bigint, price_elasticity double")
    plan = _plan(pricing.optimize_prices(products, pricing.default_pricing_rules(spark)))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(sales_reports.customer_revenue_share(spark, sf0001))
    assert "ReadSchema: struct<customer_type:string,revenue:double>" in plan


def test_recent_weeks_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(pricing_jobs.optimization_baseline(spark, sf0001))
    assert "GreaterThanOrEqual(invoice_date,ScalarSubquery" in plan


def test_rule_lookups_are_broadcast(spark, sf0001):
    plan = _plan(enrichment_jobs.price_period_adjustment(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_upsert_is_one_aggregate(spark, sf0001):
    from pricelens.operators.ingest import latest_versions
    from pricelens.sources.readers import read_table

    plan = _plan(latest_versions(read_table(spark, sf0001, "invoice_lines")))
    assert "Window" not in plan and plan.count("Exchange") == 1
