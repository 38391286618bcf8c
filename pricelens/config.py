"""Default parameters of the pricing jobs.

Every operator takes these as keyword arguments; the values here are the
defaults the pipeline was designed with.
"""

from __future__ import annotations

# Pandemic period used as a model control (inclusive dates).
COVID_START = "2020-03-01"
COVID_END = "2021-09-30"

# Drought years used as a model control.
MODEL_DROUGHT_YEARS = (2016, 2019)

# Year windows used by the descriptive reports.
REPORT_COVID_YEARS = (2020, 2022)
REPORT_DROUGHT_YEARS = (2018, 2019, 2020)

# Peak selling months (pre-monsoon and monsoon).
PEAK_SEASON_MONTHS = (5, 6, 7, 8)

# Seasons by calendar month.
SEASON_MONTHS = {
    "Pre-Monsoon": (2, 3, 4, 5),
    "Monsoon": (6, 7, 8, 9),
    "Post-Monsoon": (10, 11),
    "Winter": (12, 1),
}

# Default price-rise and volume-loss limits per lower-case category:
# (category, max_abs_increase, max_pct_increase, max_unit_drop).
DEFAULT_PRICING_RULES = (
    ("pipe", 10.0, 0.10, 0.05),
    ("irrigation", 10.0, 0.10, 0.05),
    ("fitting", 10.0, 0.10, 0.05),
    ("motor", 200.0, 0.10, 0.03),
)

# Weekly panel and model settings.
WEEK_END_DAY = "MON"          # weeks end on Monday, so they start on Tuesday
PRICE_LAGS = (1, 2)
DEMAND_LAGS = (1,)
MIN_PANEL_ROWS = 30
TEST_SIZE = 0.2
FEATURES = (
    "log_p", "log_p_lag1", "log_p_lag2", "log_q_lag1",
    "covid_flag", "drought_index", "month_sin", "month_cos",
)
TARGET = "log_q"
LINEAR_MODELS = ("OLS", "Ridge", "Lasso", "ElasticNet")
TREE_MODELS = ("RandomForest", "GradientBoosting")
ALL_MODELS = LINEAR_MODELS + TREE_MODELS
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.01
ELASTIC_NET_ALPHA = 0.01
ELASTIC_NET_L1_RATIO = 0.5
FOREST_TREES, FOREST_DEPTH = 200, 5
BOOSTING_TREES, BOOSTING_DEPTH, BOOSTING_RATE = 200, 3, 0.05
MODEL_SEED = 42
MIN_USABLE_ELASTICITY = 1e-7

# Optimisation settings.
BASELINE_WEEKS = 10
SEARCH_DRAWS = 200
SEARCH_SEED = 42
GUARDRAIL_UNIT_FLOOR = 0.95
RISK_THRESHOLD = 0.08

# Dates outside which an invoice line is suspicious.
VALID_FROM = "2019-01-01"
VALID_TO = "2025-06-30"
