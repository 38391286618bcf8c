"""Line and store-sale enrichment jobs driven by the rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import enrichment
from pricelens.sources.readers import read_table


def calendar_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and season from each line's date, flagging disagreeing stored fields."""
    return enrichment.calendar_enrichment(read_table(spark, data_dir, "invoice_lines"))


_SEASON_SQL = """CASE WHEN month(invoice_date) IN (2, 3, 4, 5) THEN 'Pre-Monsoon'
            WHEN month(invoice_date) IN (6, 7, 8, 9) THEN 'Monsoon'
            WHEN month(invoice_date) IN (10, 11) THEN 'Post-Monsoon' ELSE 'Winter' END"""

CALENDAR_ENRICHMENT_SQL = f"""
SELECT invoice_id, loaded_at, year(invoice_date)::BIGINT AS year, month(invoice_date)::BIGINT AS month,
       {_SEASON_SQL} AS season,
       (year IS NOT DISTINCT FROM year(invoice_date) AND month IS NOT DISTINCT FROM month(invoice_date)
        AND season IS NOT DISTINCT FROM ({_SEASON_SQL})) AS matches
FROM invoice_lines
"""


def inflation_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's prices in 2019 terms from category inflation and yearly corrections."""
    lines = read_table(spark, data_dir, "invoice_lines")
    out = enrichment.inflation_adjust(lines, read_table(spark, data_dir, "inflation_rates"),
                                      read_table(spark, data_dir, "year_corrections"), base_year=2019)
    return out.select("invoice_id", "loaded_at", "price_index", "real_mrp", "real_selling_price")


INFLATION_ADJUSTED_PRICES_SQL = """
WITH j AS (SELECT l.invoice_id, l.loaded_at, l.mrp, l.selling_price,
                  pow(1 + r.annual_rate, l.year - 2019) * coalesce(c.correction, 1.0) AS price_index
           FROM invoice_lines l LEFT JOIN inflation_rates r ON l.product_category = r.category
           LEFT JOIN year_corrections c ON l.year = c.year)
SELECT invoice_id, loaded_at, price_index, mrp / price_index AS real_mrp,
       selling_price / price_index AS real_selling_price FROM j
"""


def price_period_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated price multipliers applied to each line, the first matching period winning."""
    out = enrichment.apply_price_periods(read_table(spark, data_dir, "invoice_lines"),
                                         read_table(spark, data_dir, "price_periods"))
    return out.select("invoice_id", "loaded_at", "period_id", "multiplier", "adjusted_price")


PRICE_PERIOD_ADJUSTMENT_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS rid FROM invoice_lines),
m AS (
  SELECT l.invoice_id, l.loaded_at, l.selling_price, l.invoice_date, l.rid,
         arg_min(p.period_id, p.priority) AS period_id, arg_min(p.multiplier, p.priority) AS multiplier
  FROM l LEFT JOIN price_periods p ON l.invoice_date BETWEEN p.start_date AND p.end_date
  GROUP BY ALL)
SELECT invoice_id, loaded_at, period_id, coalesce(multiplier, 1.0) AS multiplier,
       selling_price * coalesce(multiplier, 1.0) AS adjusted_price FROM m
"""


def demand_factor_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-level quantities scaled by season, customer-type, year and promotion factors."""
    out = enrichment.apply_demand_factors(read_table(spark, data_dir, "store_sales"),
                                          read_table(spark, data_dir, "demand_factors"))
    return out.select("date", "store_id", "product_id", "customer_type", "quantity_sold",
                      "demand_factor", "adjusted_quantity")


DEMAND_FACTOR_ADJUSTMENT_SQL = """
WITH f AS (SELECT DISTINCT ON (factor_kind, factor_key, category) * FROM demand_factors),
s AS (SELECT *, CAST(year(date) AS VARCHAR) AS year_key,
             CASE WHEN promotion_flag THEN 'true' END AS promo_key FROM store_sales),
j AS (
  SELECT s.*,
    coalesce((SELECT factor FROM f WHERE factor_kind = 'season' AND factor_key = s.season AND category = s.category),
             (SELECT factor FROM f WHERE factor_kind = 'season' AND factor_key = s.season AND category IS NULL), 1.0)
    * coalesce((SELECT factor FROM f WHERE factor_kind = 'customer_type' AND factor_key = s.customer_type
                AND category = s.category),
               (SELECT factor FROM f WHERE factor_kind = 'customer_type' AND factor_key = s.customer_type
                AND category IS NULL), 1.0)
    * coalesce((SELECT factor FROM f WHERE factor_kind = 'year' AND factor_key = s.year_key AND category = s.category),
               (SELECT factor FROM f WHERE factor_kind = 'year' AND factor_key = s.year_key AND category IS NULL), 1.0)
    * coalesce((SELECT factor FROM f WHERE factor_kind = 'promotion' AND factor_key = s.promo_key
                AND category = s.category),
               (SELECT factor FROM f WHERE factor_kind = 'promotion' AND factor_key = s.promo_key
                AND category IS NULL), 1.0) AS demand_factor
  FROM s)
SELECT date, store_id, product_id, customer_type, quantity_sold, demand_factor,
       quantity_sold * demand_factor AS adjusted_quantity
FROM j
"""


def segment_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand response of each store sale to its price deviation, by customer segment."""
    out = enrichment.segment_price_response(read_table(spark, data_dir, "store_sales"),
                                            read_table(spark, data_dir, "segment_sensitivity"), k=1.0)
    return out.select("date", "store_id", "product_id", "customer_type", "sensitivity", "price_ratio",
                      "response", "expected_quantity")


SEGMENT_PRICE_RESPONSE_SQL = """
WITH j AS (SELECT s.*, coalesce(g.sensitivity, 1.0) AS sens,
                  CASE WHEN s.base_price = 0 THEN NULL ELSE s.actual_price / s.base_price END AS ratio
           FROM store_sales s LEFT JOIN segment_sensitivity g ON s.customer_type = g.customer_type)
SELECT date, store_id, product_id, customer_type, sens AS sensitivity, ratio AS price_ratio,
       exp(-1.0 * sens * (ratio - 1)) AS response, quantity_sold * exp(-1.0 * sens * (ratio - 1)) AS expected_quantity
FROM j
"""


def line_economics_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed line price, revenue and profit, flagging inconsistent lines."""
    return enrichment.line_economics_check(read_table(spark, data_dir, "invoice_lines"))


LINE_ECONOMICS_CHECK_SQL = """
WITH c AS (
  SELECT *,
    round_even(CAST(mrp * (1 - discount_pct / 100) AS DECIMAL(38, 12)), 2)::DOUBLE AS calc_selling_price,
    round_even(CAST(quantity * selling_price AS DECIMAL(38, 12)), 2)::DOUBLE AS calc_revenue,
    round_even(CAST(quantity * (selling_price - unit_cost) AS DECIMAL(38, 12)), 2)::DOUBLE AS calc_profit
  FROM invoice_lines)
SELECT invoice_id, loaded_at, calc_selling_price, calc_revenue, calc_profit,
       coalesce(abs(selling_price - calc_selling_price) <= greatest(0.015, 0.0001 * abs(mrp))
                AND abs(revenue - calc_revenue) <= 0.015
                AND (unit_cost IS NULL OR abs(profit - calc_profit) <= 0.015), false) AS consistent
FROM c
"""
