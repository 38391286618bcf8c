"""Demand panel, per-product models and elasticity estimation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens import config
from pricelens.operators import cross_price, distribution, features, models
from pricelens.plans.publish import publish, published
from pricelens.sources.readers import read_table
from pricelens.sources.writers import write_elasticities


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def panel_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly demand panel built from the invoice lines of ``data_dir``."""
    return features.weekly_demand_panel(_lines(spark, data_dir))


def product_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw product name and specification pair with its normalised key."""
    return features.product_key_map(_lines(spark, data_dir))


PRODUCT_KEY_MAP_SQL = """
WITH p AS (SELECT product_name, specification, count(*)::BIGINT AS n_lines FROM invoice_lines GROUP BY ALL),
k AS (SELECT *, trim(regexp_replace(lower(coalesce(product_name, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') || '__' ||
               trim(regexp_replace(lower(coalesce(specification, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') AS product_id
      FROM p)
SELECT product_name, specification, product_id, n_lines,
       count(*) OVER (PARTITION BY product_id)::BIGINT AS n_variants
FROM k
"""


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales date with its Tuesday-start week and sequential week number."""
    return features.week_calendar(_lines(spark, data_dir))


WEEK_CALENDAR_SQL = """
WITH d AS (SELECT invoice_date, count(*)::BIGINT AS n_lines FROM invoice_lines GROUP BY invoice_date),
w AS (SELECT invoice_date, n_lines,
             invoice_date - CAST(((dayofweek(invoice_date) - 2 + 7) % 7) AS INTEGER) AS week_start_date FROM d)
SELECT invoice_date, week_start_date,
       (1 + (week_start_date - min(week_start_date) OVER ()) // 7)::BIGINT AS week_id, n_lines
FROM w ORDER BY invoice_date
"""


def weekly_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product-by-week demand panel and write it as the panel table."""
    return publish(spark, panel_from(spark, data_dir), "weekly_demand_panel", "weekly_panel", data_dir)


WEEKLY_DEMAND_PANEL_SQL = """
WITH k AS (
  SELECT trim(regexp_replace(lower(coalesce(product_name, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') || '__' ||
         trim(regexp_replace(lower(coalesce(specification, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') AS product_id,
         invoice_date - CAST(((dayofweek(invoice_date) - 2 + 7) % 7) AS INTEGER) AS ws,
         invoice_date, quantity, revenue, selling_price
  FROM invoice_lines),
w AS (SELECT *, (1 + (ws - min(ws) OVER ()) // 7)::BIGINT AS week_id FROM k),
g AS (
  SELECT product_id, week_id, sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue,
         avg(selling_price) AS avg_price,
         max(CASE WHEN invoice_date BETWEEN DATE '2020-03-01' AND DATE '2021-09-30' THEN 1 ELSE 0 END)::BIGINT
           AS covid_flag,
         avg(CASE WHEN year(invoice_date) IN (2016, 2019) THEN 1.0 ELSE 0.0 END) AS drought_index,
         avg(sin(2 * pi() * month(invoice_date) / 12)) AS month_sin,
         avg(cos(2 * pi() * month(invoice_date) / 12)) AS month_cos
  FROM w GROUP BY product_id, week_id),
p AS (SELECT *, ln(quantity) AS log_q, ln(avg_price) AS log_p FROM g WHERE quantity > 0 AND avg_price > 0),
l AS (SELECT *, lag(log_p, 1) OVER (PARTITION BY product_id ORDER BY week_id) AS log_p_lag1,
                lag(log_p, 2) OVER (PARTITION BY product_id ORDER BY week_id) AS log_p_lag2,
                lag(log_q, 1) OVER (PARTITION BY product_id ORDER BY week_id) AS log_q_lag1 FROM p)
SELECT product_id, week_id, quantity, revenue, avg_price, covid_flag, drought_index, month_sin, month_cos,
       log_q, log_p, log_p_lag1, log_p_lag2, log_q_lag1
FROM l WHERE log_p_lag1 IS NOT NULL AND log_p_lag2 IS NOT NULL AND log_q_lag1 IS NOT NULL
"""


def eligible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per product and whether they suffice to fit demand models."""
    return features.eligible_products(panel_from(spark, data_dir))


ELIGIBLE_PRODUCTS_SQL = f"""
WITH panel AS ({WEEKLY_DEMAND_PANEL_SQL})
SELECT product_id, count(*)::BIGINT AS n_rows, count(*) >= 30 AS eligible FROM panel GROUP BY product_id
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product time split of panel weeks into training and test weeks."""
    return features.train_test_split(panel_from(spark, data_dir))


TRAIN_TEST_SPLIT_SQL = f"""
WITH panel AS ({WEEKLY_DEMAND_PANEL_SQL}),
s AS (SELECT product_id, count(*)::BIGINT AS n_rows, max(week_id)::BIGINT AS max_week_id FROM panel
      GROUP BY product_id HAVING count(*) >= 30),
t AS (SELECT *, (max_week_id - floor(0.2 * n_rows))::BIGINT AS split_week_id FROM s)
SELECT t.product_id, t.n_rows, t.max_week_id, t.split_week_id,
       count(*) FILTER (WHERE p.week_id <= t.split_week_id)::BIGINT AS n_train,
       count(*) FILTER (WHERE p.week_id > t.split_week_id)::BIGINT AS n_test
FROM t JOIN panel p USING (product_id) GROUP BY ALL
"""


def linear_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS, Ridge, Lasso and ElasticNet per product, scored on held-out weeks."""
    return models.evaluate_models(panel_from(spark, data_dir), config.LINEAR_MODELS)


def tree_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest and gradient boosting per product, scored on held-out weeks."""
    return models.evaluate_models(panel_from(spark, data_dir), config.TREE_MODELS)


def demand_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out weekly predictions of each linear model per product."""
    return models.prediction_errors(models.model_predictions(panel_from(spark, data_dir), config.LINEAR_MODELS))


def estimate_elasticities(spark: SparkSession, data_dir: str,
                          model_names=config.LINEAR_MODELS) -> DataFrame:
    """The chosen (lowest held-out error, usable) model and elasticity per product.

    Tree models never carry an elasticity, so they can never be chosen; the
    pricing path fits the linear models only and gets the same table.
    """
    return models.best_model(models.evaluate_models(panel_from(spark, data_dir), model_names))


def elasticity_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all six models per product, choose each product's best, write the elasticity table."""
    return _publish_elasticities(spark, data_dir, config.ALL_MODELS)


def _publish_elasticities(spark: SparkSession, data_dir: str, model_names) -> DataFrame:
    return publish(spark, estimate_elasticities(spark, data_dir, model_names), "elasticity_estimation", "elasticities",
                   data_dir, writer=write_elasticities, inputs=["invoice_lines"])


def current_elasticities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved elasticity table, estimated and saved first where it is missing or older than the sales."""
    saved = published(spark, "elasticity_estimation", "elasticities", data_dir, ["invoice_lines"])
    return _publish_elasticities(spark, data_dir, config.LINEAR_MODELS) if saved is None else saved


def top_models_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best usable demand models per product by held-out error."""
    return models.top_models(models.evaluate_models(panel_from(spark, data_dir), config.LINEAR_MODELS), 3)


def elasticity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated elasticities of the saved table in twenty equal-width bins."""
    return distribution.equal_width_histogram(current_elasticities(spark, data_dir), "price_elasticity", 20)


def cross_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the five products whose prices move its demand most, as substitutes or complements."""
    panel = publish(spark, panel_from(spark, data_dir), "cross_price_elasticity", "weekly_panel", data_dir)
    return cross_price.cross_price_elasticity(panel, _lines(spark, data_dir))
