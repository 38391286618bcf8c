"""Edge cases of the movement reports, and brute force where SQL cannot state a result. All rows are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from pricelens import config
from pricelens.operators import buyers, pricing, versions
from pricelens.plans import demand_jobs, movement_reports, pricing_jobs
from pricelens.sources.readers import read_table


def test_changes_between_versions(spark, monkeypatch):
    schema = "key long, amount double, note string"
    before = [(1, 1.0, None), (2, 2.0, "a"), (2, 2.0, "a"), (3, 3.0, "x"), (4, 1.0, "b"), (4, 5.0, "c"), (5, 1.0, ""), *[(9, 1.0, "many")] * 500]
    after = [(4, 5.0, "c"), (4, 1.0, "b"), (1, 1.0, None), (2, 2.0, "a"), (5, 1.0, None), (6, 7.0, "new"), *[(9, 1.0, "many")] * 501]
    old, new = (spark.createDataFrame(rows, schema).repartition(3) for rows in (before, after))
    expected = {(2, "changed", 2, 1, 4.0, 2.0), (3, "removed", 1, 0, 3.0, 0.0), (5, "changed", 1, 1, 1.0, 1.0), (6, "added", 0, 1, 0.0, 7.0),
                (9, "changed", 500, 501, 500.0, 501.0)}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    for parts in (1, 1 << 14):
        monkeypatch.setattr(versions, "PARTS", parts)
        assert set(map(tuple, versions.table_changes(old, new, "key", "amount").collect())) == expected
        assert set(map(tuple, versions.table_changes(new, old, "key", "amount").collect())) == {(k, turned[c], b, a, y, x) for k, c, a, b, x, y in expected}
        assert versions.table_changes(old, old, "key", "amount").count() == 0
    assert versions.changed_parts(old, old, "key").count() == 0 and versions.changed_parts(old, new, "key").count() == 5


def test_buyers_are_counted_within_ten_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    orders = pd.read_parquet(os.path.join(data_dir, "orders.parquet"), columns=["o_custkey", "o_orderdate"]).dropna()
    orders["day"] = orders["o_orderdate"].dt.normalize()
    found = movement_reports.active_buyers(spark, data_dir).toPandas().set_index("day")
    assert len(found) == orders["day"].nunique() and (found["n_orders"].sum() == len(orders))
    for day in list(found.index[::150]) + [found.index.max()]:
        for days in (7, 30, 365):
            end = pd.Timestamp(day)
            exact = orders[(orders["day"] <= end) & (orders["day"] > end - pd.Timedelta(days=days))]["o_custkey"].nunique()
            assert abs(found.loc[day, f"buyers_{days}d"] - exact) <= max(1, 0.1 * exact)
    daily = buyers.daily_buyers(read_table(spark, data_dir, "orders"))
    exact = orders[orders["day"].between("1996-02-01", "1996-07-15")]["o_custkey"].nunique()
    assert buyers.buyers_between(daily, "1996-02-01", "1996-07-15").first()[0] == pytest.approx(exact, rel=0.1)
    assert buyers.buyers_between(daily, "1890-01-01", "1890-02-01").first()[0] == 0


def test_scenarios_follow_each_product(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = pricing_jobs.price_scenario_simulation(spark, data_dir).toPandas()
    base = pricing.attach_elasticity(pricing_jobs.baseline_from(spark, data_dir), demand_jobs.current_elasticities(spark, data_dir)).toPandas()
    for row in found.itertuples():
        own = base[base["product_category"] == row.product_category]
        ratio = np.where(own["price_elasticity"].notna() & (own["base_price"] > 0) & (own["units_sold"] > 0), 1 + row.price_change_percent / 100, 1.0)
        units = own["units_sold"] * ratio ** own["price_elasticity"].fillna(0)
        revenue, cost = own["base_price"] * ratio * units, (own["revenue"] - own["profit"]) * ratio ** own["price_elasticity"].fillna(0)
        assert row.n_products == len(own) and row.units == pytest.approx(units.sum()) and row.revenue == pytest.approx(revenue.sum())
        assert row.profit == pytest.approx((revenue - cost).sum()) and row.base_revenue == pytest.approx((own["base_price"] * own["units_sold"]).sum())


def test_whole_rows_are_not_shuffled_to_compare_versions(spark):
    old, new = (spark.createDataFrame([(1, 1.0, note)], "key long, amount double, note string") for note in "ab")
    changes = versions.table_changes(old, new, "key", "amount")
    assert changes.count() == 1
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and not [row for row in plan.split("\n") if "hashpartitioning(key" in row and "note" in row]
