"""Whole jobs on the sf0.01 tables checked against brute-force recomputations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from pricelens import config
from pricelens.plans import demand_jobs, pricing_jobs
from tests.conftest import duck_connection

FEATURES = list(config.FEATURES)


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def panel_pdf(sf001):
    return duck_connection(sf001).execute(demand_jobs.WEEKLY_DEMAND_PANEL_SQL).fetchdf()


def _split(g: pd.DataFrame):
    g = g.sort_values("week_id")
    split = g.week_id.max() - int(np.floor(0.2 * len(g)))
    return g[g.week_id <= split], g[g.week_id > split]


def _lasso_brute(X, y, alpha, l1_ratio, sweeps=20000):
    """Plain cyclic coordinate descent on the raw residual, run to a fixed point."""
    Xc, yc = X - X.mean(0), y - y.mean()
    n, p = Xc.shape
    w = np.zeros(p)
    norms = (Xc ** 2).sum(0) / n
    for _ in range(sweeps):
        old = w.copy()
        for j in range(p):
            if norms[j] == 0:
                continue
            r = yc - Xc @ w + Xc[:, j] * w[j]
            rho = Xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha * l1_ratio, 0) / (norms[j] + alpha * (1 - l1_ratio))
        if np.abs(w - old).max() < 1e-13:
            break
    return w


def _brute_force_models(panel: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for pid, g in panel.groupby("product_id"):
        if len(g) < 30:
            continue
        train, test = _split(g)
        X, y = train[FEATURES].to_numpy(float), train["log_q"].to_numpy(float)
        Xt, yt = test[FEATURES].to_numpy(float), test["log_q"].to_numpy(float)
        A = np.column_stack([np.ones(len(X)), X])
        ols = np.linalg.lstsq(A - np.r_[0, X.mean(0)], y, rcond=None)[0]
        Xc = X - X.mean(0)
        ridge = np.linalg.solve(Xc.T @ Xc + np.eye(8), Xc.T @ (y - y.mean()))
        fits = {"OLS": ols[1:], "Ridge": ridge, "Lasso": _lasso_brute(X, y, 0.01, 1.0),
                "ElasticNet": _lasso_brute(X, y, 0.01, 0.5)}
        for name, w in fits.items():
            b = y.mean() - X.mean(0) @ w
            pred = Xt @ w + b
            mape = 100 * np.mean(np.abs(np.exp(yt) - np.exp(pred)) / np.exp(yt))
            rows.append((pid, name, mape, len(train), len(test), w[0]))
    return pd.DataFrame(rows, columns=["product_id", "model", "test_mape", "n_train_weeks", "n_test_weeks",
                                       "price_elasticity"])


def test_linear_models_match_brute_force(spark, sf001, panel_pdf):
    got = demand_jobs.linear_demand_models(spark, sf001).toPandas()
    want = _brute_force_models(panel_pdf)
    merged = want.merge(got, on=["product_id", "model"], suffixes=("_want", "_got"))
    assert len(merged) == len(want) == len(got)
    assert (merged.n_train_weeks_want == merged.n_train_weeks_got).all()
    assert (merged.n_test_weeks_want == merged.n_test_weeks_got).all()
    assert np.allclose(merged.price_elasticity_got, merged.price_elasticity_want, rtol=1e-4, atol=1e-6)
    assert np.allclose(merged.test_mape_got, merged.test_mape_want, rtol=1e-4, atol=1e-6)


def test_tree_models_repeat_and_beat_a_constant(spark, sf001, panel_pdf):
    first = demand_jobs.tree_demand_models(spark, sf001).toPandas().sort_values(["product_id", "model"])
    again = demand_jobs.tree_demand_models(spark, sf001).toPandas().sort_values(["product_id", "model"])
    assert np.array_equal(first.test_mape.to_numpy(), again.test_mape.to_numpy())
    assert first.price_elasticity.isna().all() and (first.test_mape >= 0).all()
    constant = []
    for pid, g in panel_pdf.groupby("product_id"):
        if len(g) < 30:
            continue
        train, test = _split(g)
        pred = train.log_q.mean()
        constant.append(100 * np.mean(np.abs(np.exp(test.log_q) - np.exp(pred)) / np.exp(test.log_q)))
    forest = first[first.model == "RandomForest"]
    assert len(forest) == len(constant)
    assert forest.test_mape.mean() <= np.mean(constant)
    boosted = first[first.model == "GradientBoosting"]
    assert len(boosted) == len(constant) and np.isfinite(boosted.test_mape).all()


def test_chosen_elasticity_is_the_best_usable_model(spark, sf001):
    results = demand_jobs.linear_demand_models(spark, sf001).toPandas()
    chosen = demand_jobs.estimate_elasticities(spark, sf001).toPandas().set_index("product_id")
    usable = results[results.price_elasticity.abs() > 1e-7]
    for pid, g in usable.groupby("product_id"):
        best = g.sort_values(["test_mape", "model"]).iloc[0]
        assert chosen.loc[pid, "model"] == best.model
        assert chosen.loc[pid, "price_elasticity"] == pytest.approx(best.price_elasticity)


def test_optimised_prices_stay_within_their_bounds(spark, sf001):
    out = pricing_jobs.optimized_prices(spark, sf001).toPandas().set_index("product_id")
    base = pricing_jobs.optimization_baseline(spark, sf001).toPandas().set_index("product_id")
    chosen = demand_jobs.estimate_elasticities(spark, sf001).toPandas().set_index("product_id")
    rules = duck_connection(sf001).execute("SELECT * FROM pricing_rules").fetchdf().set_index("category")
    assert len(out) == len(base)
    for pid, row in out.iterrows():
        b = base.loc[pid]
        rule = rules.loc[b.product_category.lower()]
        p0, q0 = float(b.base_price), float(b.units_sold)
        e = chosen.price_elasticity.get(pid)
        assert row.base_revenue == b.revenue and row.base_units == b.units_sold
        cap = p0 + min(rule.max_abs_increase, rule.max_pct_increase * p0)
        if e is None or pd.isna(e) or e <= -1 or p0 <= 0 or q0 <= 0:
            assert row.optimized_price == b.base_price
            continue
        best_price = cap if e >= 0 else min(cap, p0 * (1 - rule.max_unit_drop) ** (1 / e))
        price = p0 * (row.optimized_units / q0) ** (1 / e) if e != 0 else None
        best_revenue = best_price * q0 * (best_price / p0) ** e
        assert row.optimized_revenue <= best_revenue * (1 + 1e-9)
        assert row.optimized_revenue >= p0 * q0 * (1 - 1e-12)
        assert row.optimized_units >= q0 * (1 - rule.max_unit_drop) * (1 - 1e-12)
        if price is not None:
            assert p0 * (1 - 1e-9) <= price <= best_price * (1 + 1e-9)
            assert row.optimized_price == round(price)


def test_held_out_predictions_match_brute_force(spark, sf001, panel_pdf):
    got = demand_jobs.demand_model_predictions(spark, sf001).toPandas()
    got = got[got.model == "OLS"].set_index(["product_id", "week_id"])
    checked = 0
    for pid, g in panel_pdf.groupby("product_id"):
        if len(g) < 30:
            continue
        train, test = _split(g)
        X, y = train[FEATURES].to_numpy(float), train["log_q"].to_numpy(float)
        Xc = X - X.mean(0)
        w = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]
        pred = np.exp(test[FEATURES].to_numpy(float) @ w + y.mean() - X.mean(0) @ w)
        rows = got.loc[[(pid, wk) for wk in test.week_id]]
        assert np.allclose(rows.predicted_quantity.to_numpy(), pred, rtol=1e-6)
        assert np.allclose(rows.actual_quantity.to_numpy(), np.exp(test.log_q.to_numpy()))
        checked += 1
    assert checked == got.reset_index().product_id.nunique()


def test_top_models_rank_the_usable_models(spark, sf001):
    results = demand_jobs.linear_demand_models(spark, sf001).toPandas()
    top = demand_jobs.top_models_per_product(spark, sf001).toPandas()
    usable = results[results.price_elasticity.abs() > 1e-7].sort_values(["product_id", "test_mape", "model"])
    want = usable.groupby("product_id").head(3).copy()
    want["rank"] = want.groupby("product_id").cumcount() + 1
    merged = want.merge(top, on=["product_id", "rank"], suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(top)
    assert (merged.model_w == merged.model_g).all()


def test_exact_prices_match_the_closed_form(spark, sf001):
    out = pricing_jobs.price_optimization_exact(spark, sf001).toPandas().set_index("product_id")
    base = pricing_jobs.optimization_baseline(spark, sf001).toPandas().set_index("product_id")
    chosen = demand_jobs.estimate_elasticities(spark, sf001).toPandas().set_index("product_id")
    rules = duck_connection(sf001).execute("SELECT * FROM pricing_rules").fetchdf().set_index("category")
    for pid, b in base.iterrows():
        rule = rules.loc[b.product_category.lower()]
        p0, q0 = float(b.base_price), float(b.units_sold)
        e = chosen.price_elasticity.get(pid, np.nan)
        cap = p0 + min(rule.max_abs_increase, rule.max_pct_increase * p0)
        if np.isnan(e) or e <= -1 or p0 <= 0 or q0 <= 0:
            price = p0
        elif e >= 0:
            price = cap
        else:
            price = min(cap, p0 * (1 - rule.max_unit_drop) ** (1 / e))
        units = q0 * (price / p0) ** e if price != p0 else q0
        row = out.loc[pid]
        assert row.optimized_units == pytest.approx(units, rel=1e-9)
        assert row.optimized_revenue == pytest.approx(price * units, rel=1e-9)
        assert row.optimized_price == (b.base_price if price == p0 else round(price))


def test_forest_agrees_roughly_with_spark_ml_on_one_product(spark, panel_pdf):
    """Cross-check against Spark ML's forest (binned splits, other random streams)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    from pricelens.operators import estimators

    pid, g = next((p, g) for p, g in panel_pdf.groupby("product_id") if len(g) >= 200)
    train, test = _split(g)
    X, y = train[FEATURES].to_numpy(float), train["log_q"].to_numpy(float)
    Xt, yt = test[FEATURES].to_numpy(float), test["log_q"].to_numpy(float)
    ours = estimators.fit_predict_forest(X, y, Xt, 200, 5, 42)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestRegressor(labelCol="log_q", numTrees=200, maxDepth=5, featureSubsetStrategy="all",
                                   seed=42, maxBins=256)
    model = forest.fit(assemble.transform(spark.createDataFrame(train[FEATURES + ["log_q"]])))
    theirs = np.array([r.prediction for r in model.transform(
        assemble.transform(spark.createDataFrame(test[FEATURES + ["log_q"]]))).select("prediction").collect()])

    def mape(pred):
        return 100 * np.mean(np.abs(np.exp(yt) - np.exp(pred)) / np.exp(yt))

    assert abs(mape(ours) - mape(theirs)) <= 0.25 * mape(theirs)
    assert np.corrcoef(ours, theirs)[0, 1] > 0.7


def test_boosting_agrees_with_spark_ml_on_one_product(spark, panel_pdf):
    """Cross-check against Spark ML's gradient-boosted trees with the same settings."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    from pricelens.operators import estimators

    pid, g = next((p, g) for p, g in panel_pdf.groupby("product_id") if len(g) >= 200)
    train, test = _split(g)
    X, y = train[FEATURES].to_numpy(float), train["log_q"].to_numpy(float)
    Xt = test[FEATURES].to_numpy(float)
    # 60 rounds on both sides keep the check quick; the settings otherwise match.
    ours = estimators.fit_predict_boosting(X, y, Xt, 60, 3, 0.05)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    boost = GBTRegressor(labelCol="log_q", maxIter=60, maxDepth=3, stepSize=0.05, seed=42, maxBins=256)
    model = boost.fit(assemble.transform(spark.createDataFrame(train[FEATURES + ["log_q"]])))
    theirs = np.array([r.prediction for r in model.transform(
        assemble.transform(spark.createDataFrame(test[FEATURES + ["log_q"]]))).select("prediction").collect()])
    # Spark ML starts from the first tree instead of the mean, so compare shapes, not values.
    assert np.corrcoef(ours, theirs)[0, 1] > 0.7
