"""Declared schemas of the input and output tables.

Reading with a declared schema avoids inference passes over large inputs and
pins column types (money as double, counts as bigint, dates as date).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _DT, _TS, _B = (
    T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INVOICE_LINES = _schema(
    ("invoice_id", _L), ("invoice_date", _DT), ("year", _L), ("month", _L),
    ("season", _S), ("customer_type", _S), ("brand", _S), ("product_name", _S),
    ("product_category", _S), ("specification", _S), ("quantity", _L), ("mrp", _D),
    ("selling_price", _D), ("unit_cost", _D), ("discount_pct", _D), ("revenue", _D),
    ("profit", _D), ("loaded_at", _TS),
)

STORE_SALES = _schema(
    ("date", _DT), ("store_id", _L), ("product_id", _S), ("brand", _S),
    ("product_name", _S), ("category", _S), ("customer_type", _S), ("season", _S),
    ("cost", _D), ("base_price", _D), ("actual_price", _D), ("competitor_price", _D),
    ("promotion_flag", _B), ("quantity_sold", _L), ("revenue", _D), ("profit", _D),
)

ORDERS = _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderdate", T.TimestampNTZType()))

PRICE_PROPOSALS = _schema(
    ("proposal_id", _L), ("product_name", _S), ("specification", _S),
    ("product_category", _S), ("proposed_price", _D), ("assumed_elasticity", _D),
    ("submitted_at", _TS),
)

PRICING_RULES = _schema(
    ("category", _S), ("max_abs_increase", _D), ("max_pct_increase", _D), ("max_unit_drop", _D),
)

PRICE_PERIODS = _schema(
    ("period_id", _L), ("start_date", _DT), ("end_date", _DT), ("multiplier", _D), ("priority", _L),
)

DEMAND_FACTORS = _schema(
    ("factor_kind", _S), ("factor_key", _S), ("factor", _D), ("category", _S),
)

INFLATION_RATES = _schema(("category", _S), ("annual_rate", _D))

YEAR_CORRECTIONS = _schema(("year", _L), ("correction", _D))

SEGMENT_SENSITIVITY = _schema(("customer_type", _S), ("sensitivity", _D))

# Derived tables written by the jobs.
WEEKLY_PANEL = _schema(
    ("product_id", _S), ("week_id", _L), ("quantity", _L), ("revenue", _D),
    ("avg_price", _D), ("covid_flag", _L), ("drought_index", _D), ("month_sin", _D),
    ("month_cos", _D), ("log_q", _D), ("log_p", _D), ("log_p_lag1", _D),
    ("log_p_lag2", _D), ("log_q_lag1", _D),
)

MODEL_RESULTS = _schema(
    ("product_id", _S), ("model", _S), ("test_mape", _D), ("n_train_weeks", _L),
    ("n_test_weeks", _L), ("price_elasticity", _D),
)

BASELINE = _schema(
    ("product_id", _S), ("product_category", _S), ("base_price", _L), ("revenue", _L),
    ("profit", _L), ("discount", _L), ("units_sold", _L),
)

OPTIMIZED = _schema(
    ("product_id", _S), ("category", _S), ("base_price", _L), ("optimized_price", _L),
    ("base_units", _L), ("optimized_units", _D), ("base_revenue", _L),
    ("optimized_revenue", _D), ("revenue_change_pct", _D),
)

RECOMMENDATIONS = _schema(
    ("product_id", _S), ("category", _S), ("base_price", _L), ("optimized_price", _L),
    ("price_change", _L), ("price_change_pct", _D), ("base_units", _L),
    ("optimized_units", _D), ("unit_change_pct", _D), ("base_revenue", _L),
    ("optimized_revenue", _D), ("revenue_change_pct", _D),
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "store_sales": STORE_SALES,
    "orders": ORDERS,
    "price_proposals": PRICE_PROPOSALS,
    "pricing_rules": PRICING_RULES,
    "price_periods": PRICE_PERIODS,
    "demand_factors": DEMAND_FACTORS,
    "inflation_rates": INFLATION_RATES,
    "year_corrections": YEAR_CORRECTIONS,
    "segment_sensitivity": SEGMENT_SENSITIVITY,
    "weekly_panel": WEEKLY_PANEL,
    "elasticities": MODEL_RESULTS,
    "baseline": BASELINE,
    "optimized": OPTIMIZED,
    "recommendations": RECOMMENDATIONS,
}
