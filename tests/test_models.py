"""Per-product demand models: estimators, the grouped fit, error and model choice."""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
import pytest

from pricelens import config
from pricelens.operators import estimators, models
from pricelens.operators.features import PANEL_COLUMNS


def _design(n=120, seed=3):
    rng = np.random.default_rng(seed)
    X = np.column_stack([
        np.log(rng.uniform(50, 150, n)),
        np.log(rng.uniform(50, 150, n)),
        np.log(rng.uniform(50, 150, n)),
        rng.normal(3, 0.5, n),
        (rng.random(n) < 0.3).astype(float),
        np.zeros(n),
        np.sin(rng.uniform(0, 6.28, n)),
        np.cos(rng.uniform(0, 6.28, n)),
    ])
    return X, rng


def test_ols_recovers_planted_elasticity_with_constant_feature():
    X, rng = _design()
    y = 8 - 1.5 * X[:, 0] + 0.2 * X[:, 3]
    coef, intercept = estimators.fit_ols(X, y)
    assert math.isclose(coef[0], -1.5, abs_tol=1e-9)
    assert coef[5] == pytest.approx(0.0, abs=1e-12)
    assert np.allclose(X @ coef + intercept, y)


def test_ridge_matches_normal_equations():
    X, rng = _design()
    y = 5 - 0.7 * X[:, 0] + rng.normal(0, 0.1, X.shape[0])
    coef, b = estimators.fit_ridge(X, y, 1.0)
    Xc, yc = X - X.mean(0), y - y.mean()
    assert np.allclose((Xc.T @ Xc + np.eye(8)) @ coef, Xc.T @ yc)


@pytest.mark.parametrize("alpha,l1_ratio", [(0.01, 1.0), (0.01, 0.5), (0.2, 1.0), (0.05, 0.3)])
def test_coordinate_descent_meets_optimality_conditions(alpha, l1_ratio):
    X, rng = _design(seed=11)
    y = 6 - 0.9 * X[:, 0] + 0.3 * X[:, 3] + rng.normal(0, 0.2, X.shape[0])
    w, b = estimators.fit_elastic_net(X, y, alpha, l1_ratio)
    n = X.shape[0]
    Xc, yc = X - X.mean(0), y - y.mean()
    grad = Xc.T @ (yc - Xc @ w) / n - alpha * (1 - l1_ratio) * w
    l1 = alpha * l1_ratio
    for j in range(8):
        if np.allclose(Xc[:, j], 0):
            assert w[j] == 0
        elif w[j] != 0:
            assert grad[j] == pytest.approx(l1 * np.sign(w[j]), rel=1e-6, abs=1e-9)
        else:
            assert abs(grad[j]) <= l1 * (1 + 1e-6)
    assert math.isclose(b, y.mean() - X.mean(0) @ w)


def test_trees_beat_a_constant_on_a_step():
    rng = np.random.default_rng(5)
    X = rng.uniform(0, 1, (200, 8))
    y = np.where(X[:, 0] > 0.5, 3.0, 1.0) + rng.normal(0, 0.05, 200)
    X_new = rng.uniform(0, 1, (60, 8))
    truth = np.where(X_new[:, 0] > 0.5, 3.0, 1.0)
    constant = np.mean((truth - y.mean()) ** 2)
    forest = estimators.fit_predict_forest(X, y, X_new, 50, 5, 42)
    boosted = estimators.fit_predict_boosting(X, y, X_new, 100, 3, 0.1)
    assert np.mean((forest - truth) ** 2) < 0.05 * constant
    assert np.mean((boosted - truth) ** 2) < 0.05 * constant
    assert np.array_equal(forest, estimators.fit_predict_forest(X, y, X_new, 50, 5, 42))


def test_forest_level_growth_matches_single_tree_growth():
    rng = np.random.default_rng(9)
    X = rng.normal(size=(150, 8))
    y = np.sin(2 * X[:, 0]) + X[:, 1] ** 2 + rng.normal(0, 0.1, 150)
    weights = np.bincount(rng.integers(0, 150, 150), minlength=150).astype(float)[None, :]
    feature, threshold, left, right, value = estimators._grow_forest(X, y, weights, 4)
    keep = weights[0] > 0
    tree = estimators.grow_tree(X[keep], y[keep], weights[0][keep], 4)
    X_new = rng.normal(size=(40, 8))
    node = np.zeros(40, dtype=int)
    for _ in range(4):
        f = feature[node]
        inner = f >= 0
        x = X_new[np.arange(40), np.where(inner, f, 0)]
        node = np.where(inner, np.where(x <= threshold[node], left[node], right[node]), node)
    assert np.allclose(value[node], estimators.predict_tree(tree, X_new))


def _boosted_tree_by_tree(X, y, X_new, n_trees, max_depth, rate):
    fitted, out = np.full(len(y), y.mean()), np.full(len(X_new), y.mean())
    for _ in range(n_trees):
        tree = estimators.grow_tree(X, y - fitted, np.ones(len(y)), max_depth)
        fitted += rate * estimators.predict_tree(tree, X)
        out += rate * estimators.predict_tree(tree, X_new)
    return out


def test_boosting_gives_the_trees_grown_one_by_one_in_less_time():
    rng = np.random.default_rng(11)
    X = np.column_stack([rng.normal(size=(230, 5)), rng.integers(0, 2, 230), rng.integers(0, 12, (230, 2))]).astype(float)
    y = np.sin(2 * X[:, 0]) + X[:, 5] + rng.normal(0, 0.3, 230)
    X_new = X[rng.integers(0, 230, 60)] + rng.normal(0, 0.01, (60, 8))

    def seconds(fit):
        begun = time.process_time()
        fit(X, y, X_new, 100, 3, 0.05)
        return time.process_time() - begun

    for rows in (1, 2, 9, 230):
        for target in (y[:rows], np.ones(rows)):
            assert np.array_equal(estimators.fit_predict_boosting(X[:rows], target, X_new, 100, 3, 0.05),
                                  _boosted_tree_by_tree(X[:rows], target, X_new, 100, 3, 0.05))
    assert min(seconds(estimators.fit_predict_boosting) for _ in range(3)) < 0.6 * min(seconds(_boosted_tree_by_tree) for _ in range(3))


def _panel_pdf(products: dict[str, tuple[float, int]], seed=1) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    frames = []
    for pid, (elasticity, n) in products.items():
        log_p = np.log(rng.uniform(80, 120, n + 2))
        log_q = 8 + elasticity * log_p
        frames.append(pd.DataFrame({
            "product_id": pid, "week_id": np.arange(1, n + 1, dtype=np.int64), "quantity": 1, "revenue": 1.0,
            "avg_price": np.exp(log_p[2:]), "covid_flag": 0, "drought_index": 0.0,
            "month_sin": np.sin(np.arange(n)), "month_cos": np.cos(np.arange(n)),
            "log_q": log_q[2:], "log_p": log_p[2:], "log_p_lag1": log_p[1:-1], "log_p_lag2": log_p[:-2],
            "log_q_lag1": rng.normal(3, 1, n),
        }))
    return pd.concat(frames, ignore_index=True)[list(PANEL_COLUMNS)]


def test_grouped_fit_recovers_each_products_elasticity(spark):
    pdf = _panel_pdf({"a": (-1.5, 60), "b": (-0.4, 45), "c": (0.3, 29)})
    panel = spark.createDataFrame(pdf)
    results = models.evaluate_models(panel, ("OLS", "Ridge"), fit_partitions=3).toPandas()
    ols = results[results.model == "OLS"].set_index("product_id")
    assert set(ols.index) == {"a", "b"}
    assert ols.loc["a", "price_elasticity"] == pytest.approx(-1.5, abs=1e-8)
    assert ols.loc["b", "price_elasticity"] == pytest.approx(-0.4, abs=1e-8)
    assert ols.loc["a", "test_mape"] == pytest.approx(0.0, abs=1e-8)
    assert (ols.loc["a", "n_train_weeks"], ols.loc["a", "n_test_weeks"]) == (48, 12)


def test_mape_is_scored_in_units(spark):
    preds = spark.createDataFrame(
        [("p", "OLS", 1, math.log(100), math.log(110), 10, 2, -1.0),
         ("p", "OLS", 2, math.log(200), math.log(180), 10, 2, -1.0)], models.PREDICTION_SCHEMA)
    row = models.mape_by_model(preds).collect()[0]
    assert row.test_mape == pytest.approx(10.0)


def test_best_model_skips_unusable_elasticities(spark):
    results = spark.createDataFrame(
        [("p", "RandomForest", 5.0, 10, 2, None), ("p", "Lasso", 6.0, 10, 2, 0.0),
         ("p", "Ridge", 7.0, 10, 2, 0.2), ("p", "OLS", 8.0, 10, 2, -0.4),
         ("q", "GradientBoosting", 1.0, 10, 2, None)],
        "product_id string, model string, test_mape double, n_train_weeks bigint, n_test_weeks bigint, "
        "price_elasticity double")
    best = models.best_model(results).collect()
    assert [(r.product_id, r.model) for r in best] == [("p", "Ridge")]
    top = models.top_models(results, 3).orderBy("rank").collect()
    assert [(r.rank, r.model) for r in top] == [(1, "Ridge"), (2, "OLS")]


def test_prediction_errors_average_to_test_mape(spark):
    pdf = _panel_pdf({"a": (-0.8, 50)}, seed=4)
    pdf["log_q"] = pdf["log_q"] + np.random.default_rng(0).normal(0, 0.1, len(pdf))
    panel = spark.createDataFrame(pdf)
    preds = models.model_predictions(panel, config.LINEAR_MODELS, fit_partitions=2)
    errors = models.prediction_errors(preds).groupBy("product_id", "model").avg("abs_pct_error").toPandas()
    mape = models.mape_by_model(preds).toPandas()
    merged = errors.merge(mape, on=["product_id", "model"])
    assert np.allclose(merged["avg(abs_pct_error)"], merged["test_mape"])


def test_pipeline_returns_results_and_panel(spark, data_root):
    import os

    from pricelens.sources.readers import read_table

    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "invoice_lines")
    results, panel = models.elasticity_pipeline_with_models(lines, models=("OLS", "Lasso"))
    res = results.toPandas()
    assert set(res.model) == {"OLS", "Lasso"}
    eligible = panel.groupBy("product_id").count().filter("count >= 30").count()
    assert res.product_id.nunique() == eligible
    single = models.elasticity_ols(panel).toPandas().set_index("product_id")
    ols = res[res.model == "OLS"].set_index("product_id")
    assert np.allclose(single.loc[ols.index, "price_elasticity"], ols["price_elasticity"])


def test_tree_models_report_null_elasticity(spark):
    from pyspark.sql import functions as F

    pdf = _panel_pdf({"a": (-0.7, 40)}, seed=2)
    results = models.evaluate_models(spark.createDataFrame(pdf), ("RandomForest", "OLS"), fit_partitions=2,
                                     params={"forest_trees": 5})
    trees = results.filter(F.col("model") == "RandomForest")
    assert trees.filter(F.col("price_elasticity").isNull()).count() == 1
    assert [r.model for r in models.best_model(results).collect()] == ["OLS"]


def test_products_without_held_out_weeks_keep_a_row(spark):
    pdf = _panel_pdf({"a": (-0.7, 4)}, seed=3)
    results = models.evaluate_models(spark.createDataFrame(pdf), ("OLS",), min_rows=3, test_size=0.2,
                                     fit_partitions=1).collect()
    assert len(results) == 1
    assert results[0].n_test_weeks == 0 and results[0].test_mape is None
    assert results[0].price_elasticity is not None
