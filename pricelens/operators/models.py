"""Per-product demand models, fitted for every product in one Spark job.

The panel is already partitioned by product after the lag window, so the
grouped fit runs without another shuffle: each task receives whole products
(a few hundred weekly rows each) over Arrow, fits every requested model on
the training weeks and emits one prediction per held-out week. The error
metric and model choice are then ordinary Spark aggregates and windows.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators import estimators
from pricelens.operators.estimators import fit_predict
from pricelens.operators.features import add_split_columns

# Executors receive the fitting code by value, so they need not have this
# package installed (the driver may start from any directory).
cloudpickle.register_pickle_by_value(estimators)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREDICTION_SCHEMA = (
    "product_id string, model string, week_id bigint, log_q double, log_q_pred double, "
    "n_train_weeks bigint, n_test_weeks bigint, price_elasticity double"
)

MODEL_PARAMS = {
    "ridge_alpha": config.RIDGE_ALPHA,
    "lasso_alpha": config.LASSO_ALPHA,
    "enet_alpha": config.ELASTIC_NET_ALPHA,
    "enet_l1_ratio": config.ELASTIC_NET_L1_RATIO,
    "forest_trees": config.FOREST_TREES,
    "forest_depth": config.FOREST_DEPTH,
    "boosting_trees": config.BOOSTING_TREES,
    "boosting_depth": config.BOOSTING_DEPTH,
    "boosting_rate": config.BOOSTING_RATE,
    "seed": config.MODEL_SEED,
}


def _fit_product(pdf: pd.DataFrame, models: Sequence[str], features: Sequence[str],
                 target: str, params: dict) -> pd.DataFrame:
    pdf = pdf.sort_values("week_id", kind="stable")
    train, test = pdf[pdf["is_train"]], pdf[~pdf["is_train"]]
    X_train = train[list(features)].to_numpy(dtype=float)
    y_train = train[target].to_numpy(dtype=float)
    X_test = test[list(features)].to_numpy(dtype=float)
    y_test = test[target].to_numpy(dtype=float)
    weeks = test["week_id"].to_numpy(dtype=np.int64)
    product = pdf["product_id"].iloc[0]
    parts = []
    for model in models:
        pred, elasticity = fit_predict(model, X_train, y_train, X_test, params)
        pred = np.asarray(pred, dtype=float)
        if len(test) == 0:
            # No held-out week (possible only with a small minimum of rows): one row
            # without a week keeps the model's result, with a null error.
            weeks_out, actual, pred = pd.array([None], dtype="Int64"), np.array([np.nan]), np.array([np.nan])
        else:
            weeks_out, actual = weeks, y_test
        parts.append(pd.DataFrame({
            "product_id": product,
            "model": model,
            "week_id": weeks_out,
            "log_q": actual,
            "log_q_pred": pred,
            "n_train_weeks": len(train),
            "n_test_weeks": len(test),
            # Tree models have no elasticity: NaN here, turned into null in Spark.
            "price_elasticity": np.nan if elasticity is None else float(elasticity),
        }))
    return pd.concat(parts, ignore_index=True)


def model_predictions(panel: DataFrame, models: Sequence[str] = config.LINEAR_MODELS,
                      min_rows: int = config.MIN_PANEL_ROWS, test_size: float = config.TEST_SIZE,
                      features: Sequence[str] = config.FEATURES, target: str = config.TARGET,
                      params: dict | None = None, fit_partitions: int | None = None) -> DataFrame:
    """Held-out predictions of each model for every eligible product.

    Products with fewer than ``min_rows`` panel rows are skipped. The split is
    computed in Spark; only the rows and columns the fit needs cross to Python.

    The panel is small in bytes but costly per row to fit, so it is spread
    over ``fit_partitions`` tasks (default: four times the default parallelism) by
    product; an explicit partition count keeps adaptive execution from
    merging the fits into a single task. The split window and the grouped fit
    reuse that partitioning.
    """
    settings = dict(MODEL_PARAMS, **(params or {}))
    models, features = tuple(models), tuple(features)
    n_parts = fit_partitions or 4 * panel.sparkSession.sparkContext.defaultParallelism
    spread = panel.repartition(n_parts, "product_id")
    split = add_split_columns(spread, test_size).filter(F.col("n_rows") >= min_rows)
    inputs = split.select("product_id", "week_id", "is_train", *features, target)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_product(pdf, models, features, target, settings)

    return inputs.groupBy("product_id").applyInPandas(fit, schema=PREDICTION_SCHEMA)


def mape_by_model(predictions: DataFrame) -> DataFrame:
    """Test MAPE in units: ``100 * mean(|exp(y) - exp(yhat)| / exp(y))`` per product and model."""
    actual, predicted = F.exp("log_q"), F.exp("log_q_pred")
    return predictions.groupBy("product_id", "model").agg(
        (F.lit(100.0) * F.avg(F.abs(actual - predicted) / actual)).alias("test_mape"),
        F.max("n_train_weeks").alias("n_train_weeks"),
        F.max("n_test_weeks").alias("n_test_weeks"),
        F.max(_nan_to_null(F.col("price_elasticity"))).alias("price_elasticity"),
    )


def _nan_to_null(col):
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def evaluate_models(panel: DataFrame, models: Sequence[str] = config.ALL_MODELS, **kwargs) -> DataFrame:
    """One row per product and model: test MAPE, train/test weeks and elasticity."""
    return mape_by_model(model_predictions(panel, models, **kwargs))


def elasticity_ols(panel: DataFrame, **kwargs) -> DataFrame:
    """Least-squares demand model per product; elasticity is the ``log_p`` coefficient."""
    return evaluate_models(panel, ("OLS",), **kwargs)


def elasticity_ridge(panel: DataFrame, alpha: float = config.RIDGE_ALPHA, **kwargs) -> DataFrame:
    """Ridge demand model per product (``RSS + alpha * ||w||^2``)."""
    return evaluate_models(panel, ("Ridge",), params={"ridge_alpha": alpha}, **kwargs)


def elasticity_lasso(panel: DataFrame, alpha: float = config.LASSO_ALPHA, **kwargs) -> DataFrame:
    """Lasso demand model per product (``RSS/2n + alpha * ||w||_1``)."""
    return evaluate_models(panel, ("Lasso",), params={"lasso_alpha": alpha}, **kwargs)


def elasticity_elastic_net(panel: DataFrame, alpha: float = config.ELASTIC_NET_ALPHA,
                           l1_ratio: float = config.ELASTIC_NET_L1_RATIO, **kwargs) -> DataFrame:
    """ElasticNet demand model per product."""
    return evaluate_models(panel, ("ElasticNet",), params={"enet_alpha": alpha, "enet_l1_ratio": l1_ratio},
                           **kwargs)


def demand_random_forest(panel: DataFrame, **kwargs) -> DataFrame:
    """Random-forest demand model per product (accuracy only; no elasticity)."""
    return evaluate_models(panel, ("RandomForest",), **kwargs)


def demand_gradient_boosting(panel: DataFrame, **kwargs) -> DataFrame:
    """Gradient-boosted demand model per product (accuracy only; no elasticity)."""
    return evaluate_models(panel, ("GradientBoosting",), **kwargs)


def elasticity_pipeline_with_models(lines: DataFrame, date_col: str = "invoice_date",
                                    models: Sequence[str] = config.ALL_MODELS) -> tuple[DataFrame, DataFrame]:
    """Invoice lines to (model results, weekly panel): keys, weeks, controls, roll-up, lags, fits."""
    from pricelens.operators.features import weekly_demand_panel

    panel = weekly_demand_panel(lines, date_col=date_col)
    return evaluate_models(panel, models), panel


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Held-out predictions in units with their absolute percentage error."""
    actual, predicted = F.exp("log_q"), F.exp("log_q_pred")
    return predictions.filter(F.col("week_id").isNotNull()).select(
        "product_id", "model", "week_id",
        actual.alias("actual_quantity"),
        predicted.alias("predicted_quantity"),
        (F.lit(100.0) * F.abs(actual - predicted) / actual).alias("abs_pct_error"),
    )


def usable_elasticities(results: DataFrame, min_abs: float = config.MIN_USABLE_ELASTICITY) -> DataFrame:
    """Results whose elasticity is known and not shrunk to zero (trees drop out)."""
    e = F.col("price_elasticity")
    return results.filter(~F.isnan(e) & (F.abs(e) > F.lit(min_abs)))


def top_models(results: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` lowest-MAPE usable models per product, ``rank`` 1 the best; ties by model name."""
    w = Window.partitionBy("product_id").orderBy(F.col("test_mape").asc(), F.col("model").asc())
    ranked = usable_elasticities(results).withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= k).select(
        "product_id", "rank", "model", "test_mape", "price_elasticity")


def best_model(results: DataFrame) -> DataFrame:
    """The lowest-MAPE usable model per product; products without one get no row."""
    w = Window.partitionBy("product_id").orderBy(F.col("test_mape").asc(), F.col("model").asc())
    ranked = usable_elasticities(results).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).select(
        "product_id", "model", "test_mape", "n_train_weeks", "n_test_weeks", "price_elasticity")
