"""Jobs over the store-level sales: demand panel, elasticities, profit-maximising prices and competitor prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import features, metrics, pooled_elasticity, profit
from pricelens.plans.publish import publish, published
from pricelens.sources.readers import read_table
from pricelens.sources.writers import write_elasticities, write_optimized


def store_elasticity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly demand panel per product and store and write it as the store panel table."""
    panel = features.store_elasticity_panel(read_table(spark, data_dir, "store_sales"))
    return publish(spark, panel, "store_elasticity_panel", "store_panel", data_dir)


_SALES_WEEKS_SQL = """
SELECT *, (1 + (ws - min(ws) OVER ()) // 7)::BIGINT AS week_id
FROM (SELECT *, date - CAST(((dayofweek(date) - 2 + 7) % 7) AS INTEGER) AS ws FROM store_sales)
"""

STORE_ELASTICITY_PANEL_SQL = f"""
WITH w AS ({_SALES_WEEKS_SQL}),
g AS (
  SELECT product_id, store_id, week_id, sum(quantity_sold)::BIGINT AS quantity, sum(revenue) AS revenue,
         avg(actual_price) AS avg_price,
         max(CASE WHEN date BETWEEN DATE '2020-03-01' AND DATE '2021-09-30' THEN 1 ELSE 0 END)::BIGINT AS covid_flag,
         avg(CASE WHEN year(date) IN (2016, 2019) THEN 1.0 ELSE 0.0 END) AS drought_index,
         avg(sin(2 * pi() * month(date) / 12)) AS month_sin, avg(cos(2 * pi() * month(date) / 12)) AS month_cos
  FROM w GROUP BY ALL),
p AS (SELECT *, ln(quantity) AS log_q, ln(avg_price) AS log_p FROM g WHERE quantity > 0 AND avg_price > 0)
SELECT *, lag(log_p, 1) OVER s AS log_p_lag1, lag(log_p, 2) OVER s AS log_p_lag2, lag(log_q, 1) OVER s AS log_q_lag1
FROM p WINDOW s AS (PARTITION BY product_id, store_id ORDER BY week_id)
QUALIFY log_p_lag2 IS NOT NULL
"""


def competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's weekly price against the observed competitor price, and how often it was above."""
    return metrics.competitor_price_gap(read_table(spark, data_dir, "store_sales"))


COMPETITOR_PRICE_GAP_SQL = f"""
WITH w AS ({_SALES_WEEKS_SQL}),
g AS (SELECT product_id, week_id, avg(actual_price) AS own_price, avg(competitor_price) AS competitor_price
      FROM w WHERE competitor_price IS NOT NULL GROUP BY ALL),
d AS (SELECT *, CASE WHEN abs(own_price - competitor_price) < 0.000001 THEN 0 ELSE own_price - competitor_price END
             AS price_gap FROM g)
SELECT *, price_gap / nullif(competitor_price, 0) AS price_gap_pct, price_gap > 0 AS is_above,
       avg(CASE WHEN price_gap > 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY product_id) AS weeks_above_share
FROM d
"""


def store_elasticity_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's own-price elasticity from store sales and write the store elasticity table.

    Products with little history get the elasticity of their category.
    """
    sales = read_table(spark, data_dir, "store_sales")
    found = pooled_elasticity.store_elasticities(features.store_elasticity_panel(sales), sales)
    return publish(spark, found, "store_elasticity_estimation", "elasticities", data_dir, writer=write_elasticities, inputs=["store_sales"])


def store_price_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most profitable price of each product in each store and write the optimised table.

    Elasticities come from the saved table, which is made first where it is
    missing or older than the sales.
    """
    elasticities = published(spark, "store_elasticity_estimation", "elasticities", data_dir, ["store_sales"])
    if elasticities is None:
        elasticities = store_elasticity_estimation(spark, data_dir)
    baseline = profit.store_baseline(read_table(spark, data_dir, "store_sales"))
    prices = profit.optimize_store_prices(baseline, elasticities, read_table(spark, data_dir, "pricing_rules"))
    return publish(spark, prices, "store_price_optimization", "optimized", data_dir, writer=write_optimized)
