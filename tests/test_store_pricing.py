"""Pooled elasticities against dense least-squares fits, and profit-maximising prices against a fine price grid."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from pricelens import config
from pricelens.operators import features, pooled_elasticity, profit
from pricelens.plans import store_reports
from pricelens.sources.readers import read_table


def dense_fit(rows: pd.DataFrame) -> float:
    """Coefficient of the log price with a dummy column for each product and store."""
    X = rows[list(config.FEATURES)].to_numpy(float)
    groups = pd.get_dummies(rows["product_id"].astype(str) + "|" + rows["store_id"].astype(str)).to_numpy(float)
    y = rows[config.TARGET].to_numpy(float)
    # Taking the dummies out first leaves the minimum norm to the features alone.
    project = lambda m: m - groups @ np.linalg.lstsq(groups, m, rcond=None)[0]
    return float(np.linalg.lstsq(project(X), project(y), rcond=1e-7)[0][0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_elasticities_equal_dense_fits(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    sales = read_table(spark, data_dir, "store_sales")
    panel = features.store_elasticity_panel(sales).toPandas()
    found = store_reports.store_elasticity_estimation(spark, data_dir).toPandas()
    pairs = sales.select("product_id", "category").distinct().toPandas()
    assert len(found) == len(pairs)
    pooled = {category: dense_fit(panel[panel.product_id.isin(some.product_id)]) if panel.product_id.isin(some.product_id).any() else None
              for category, some in pairs.groupby("category")}
    for row in found.itertuples():
        own = panel[panel.product_id == row.product_id]
        assert row.n_rows == len(own)
        shared = pooled[row.category]
        assert row.category_elasticity == pytest.approx(shared, rel=1e-6, abs=1e-7) if shared is not None else math.isnan(row.category_elasticity)
        if len(own) >= 30:
            assert row.source == "product" and row.price_elasticity == pytest.approx(dense_fit(own), rel=1e-6, abs=1e-7)
        else:
            assert row.source == (None if shared is None else "category")


def test_constant_features_and_missing_panels(spark):
    rows = [("a", 1, w, "x") for w in range(40)]
    draw = np.random.default_rng(1)
    panel = pd.DataFrame([{"product_id": p, "store_id": s, **{f: 0.0 for f in config.FEATURES}, "log_p": math.log(10 + draw.random()), "log_q": 0.0}
                          for p, s, _, _ in rows])
    panel["log_q"] = 3 - 1.5 * panel["log_p"]
    sales = spark.createDataFrame([("a", "Pipe"), ("a", "Motor"), ("b", "Pipe"), ("c", "Empty")], "product_id string, category string")
    found = {(r["product_id"], r["category"]): tuple(r)[2:] for r in pooled_elasticity.store_elasticities(spark.createDataFrame(panel), sales).collect()}
    for key, source in ((("a", "Pipe"), "product"), (("a", "Motor"), "product"), (("b", "Pipe"), "category")):
        assert found[key][2] == pytest.approx(-1.5) and found[key][3] == source
    assert found["c", "Empty"] == (0, None, None, None)


def test_prices_beat_every_price_of_a_grid(spark):
    draw = np.random.default_rng(2)
    rows = [(f"p{i}", 1, "Pipe" if i % 2 else "Motor", int(draw.integers(1, 300)), float(draw.choice([0.0, 0.5, 0.9, 1.0, 1.3])), int(draw.integers(1, 90)))
            for i in range(300)]
    rows = [(p, s, c, p0, round(share * p0, 2), q) for p, s, c, p0, share, q in rows]
    elasticity = [(p, c, float(draw.choice([-9, -3, -1.5, -1, -0.6, -0.01, 0, 0.4, 2]))) for p, _, c, *_ in rows]
    rows += [("no", 1, "Pipe", 9, 1.0, 5), ("none", 2, "Pipe", 0, 1.0, 5), ("returned", 2, "Pipe", 9, 1.0, -5)]
    elasticity += [("none", "Pipe", -1.0), ("returned", "Pipe", -1.0)]
    rules = spark.createDataFrame([("pipe", 10.0, 0.1, 0.05), ("motor", 200.0, 0.1, 0.03)],
                                  "category string, max_abs_increase double, max_pct_increase double, max_unit_drop double")
    baseline = spark.createDataFrame(rows, "product_id string, store_id long, category string, base_price long, unit_cost double, base_units long")
    known = spark.createDataFrame(elasticity, "product_id string, category string, price_elasticity double")
    found = {r["product_id"]: r for r in profit.optimize_store_prices(baseline, known, rules).collect()}
    assert len(found) == len(rows)
    by_product = {p: e for p, _, e in elasticity}
    for product, _, category, p0, cost, q0 in rows:
        got, e = found[product], by_product.get(product)
        if e is None or p0 <= 0 or q0 <= 0:
            assert (got["optimized_price"], got["optimized_units"]) == (p0, q0)
            continue
        most, drop = (200.0, 0.03) if category == "Motor" else (10.0, 0.05)
        grid = np.linspace(p0, p0 + min(most, 0.1 * p0), 4001)
        units = q0 * (grid / p0) ** e
        gains = np.where(units >= (1 - drop) * q0 * (1 - 1e-12), (grid - cost) * units, -np.inf)
        best = gains.max()
        assert got["optimized_profit"] >= best - 1e-9 * abs(best) - 1e-9
        assert got["optimized_units"] >= (1 - drop) * q0 - 1e-6
        assert abs(got["optimized_price"] - grid[np.flatnonzero(gains >= best - 1e-10 * abs(best))[0]]) <= 0.5 + (grid[1] - grid[0]) * 2


def test_whole_job_keeps_its_columns_and_fails_without_rules(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    prices = store_reports.store_price_optimization(spark, data_dir)
    assert prices.columns == ["product_id", "store_id", "category", "base_price", "optimized_price", "unit_cost", "base_units", "optimized_units",
                              "base_profit", "optimized_profit"]
    assert prices.count() > 0 and prices.where("optimized_profit < base_profit - 1e-6 or optimized_price < base_price").count() == 0
    read_table(spark, data_dir, "store_sales").write.parquet(str(tmp_path / "store_sales.parquet"))
    read_table(spark, data_dir, "pricing_rules").where("category <> 'pipe'").write.parquet(str(tmp_path / "pricing_rules.parquet"))
    with pytest.raises(Exception, match="no pricing rule for category: Pipe"):
        store_reports.store_price_optimization(spark, str(tmp_path)).collect()
