"""Profiling and descriptive sales reports over the invoice lines.

The ``*_SQL`` constants state the same results in plain SQL over tables
named as in the data folder; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import distribution, metrics, profiling
from pricelens.sources import schemas
from pricelens.sources.readers import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


# ----------------------------------------------------------------- profiling

def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the sales table."""
    return profiling.dataset_shape(_lines(spark, data_dir))


DATASET_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 18::BIGINT AS columns FROM invoice_lines"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null and null count of every column of the sales table."""
    return profiling.column_profile(_lines(spark, data_dir))


# One branch per declared column of the sales table, with its Spark type name.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name})::BIGINT AS non_null, (count(*) - count({f.name}))::BIGINT AS null_count FROM invoice_lines"
    for f in schemas.INVOICE_LINES.fields)


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest invoice date."""
    return profiling.date_range_check(_lines(spark, data_dir))


DATE_RANGE_CHECK_SQL = "SELECT min(invoice_date) AS min_date, max(invoice_date) AS max_date FROM invoice_lines"


def price_below_cost_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sold below unit cost and their percentage of all lines."""
    return profiling.price_below_cost_cases(_lines(spark, data_dir))


PRICE_BELOW_COST_CASES_SQL = """
SELECT count(*) FILTER (WHERE selling_price < unit_cost)::BIGINT AS count,
       round_even(100.0 * count(*) FILTER (WHERE selling_price < unit_cost) / count(*), 2) AS percentage
FROM invoice_lines
"""


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row sanity report: shape, date range and lines below cost."""
    return profiling.data_quality_summary(_lines(spark, data_dir))


DATA_QUALITY_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_rows, 18::BIGINT AS n_columns,
       min(invoice_date) AS min_date, max(invoice_date) AS max_date,
       count(*) FILTER (WHERE selling_price < unit_cost)::BIGINT AS below_cost_count,
       round_even(100.0 * count(*) FILTER (WHERE selling_price < unit_cost) / count(*), 2) AS below_cost_pct
FROM invoice_lines
"""


# ------------------------------------------------------------------ metrics

def customer_transaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per customer type."""
    return metrics.customer_transaction_share(_lines(spark, data_dir))


CUSTOMER_TRANSACTION_SHARE_SQL = """
SELECT customer_type, count(*)::BIGINT AS transactions FROM invoice_lines
WHERE customer_type IS NOT NULL GROUP BY customer_type ORDER BY transactions DESC, customer_type
"""


def customer_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer type."""
    return metrics.customer_revenue_share(_lines(spark, data_dir))


CUSTOMER_REVENUE_SHARE_SQL = """
SELECT customer_type, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
WHERE customer_type IS NOT NULL GROUP BY customer_type ORDER BY revenue DESC, customer_type
"""


def customer_revenue_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer type's percentage of total revenue."""
    return metrics.customer_revenue_percent(_lines(spark, data_dir))


CUSTOMER_REVENUE_PERCENT_SQL = """
WITH r AS (SELECT customer_type, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
           WHERE customer_type IS NOT NULL GROUP BY customer_type)
SELECT customer_type, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE round_even(100.0 * revenue / sum(revenue) OVER (), 1) END AS percent
FROM r ORDER BY revenue DESC, customer_type
"""


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product name as written."""
    return metrics.product_revenue_share(_lines(spark, data_dir))


PRODUCT_REVENUE_SHARE_SQL = """
SELECT product_name, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY revenue DESC, product_name
"""


def yearly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per year."""
    return metrics.yearly_transactions(_lines(spark, data_dir))


YEARLY_TRANSACTIONS_SQL = """
SELECT year, count(*)::BIGINT AS transactions FROM invoice_lines WHERE year IS NOT NULL
GROUP BY year ORDER BY year
"""


def monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per month of the year, pooled over years."""
    return metrics.monthly_transactions(_lines(spark, data_dir))


MONTHLY_TRANSACTIONS_SQL = """
SELECT month, count(*)::BIGINT AS transactions FROM invoice_lines WHERE month IS NOT NULL
GROUP BY month ORDER BY month
"""


def category_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year and product category."""
    return metrics.category_yearly_revenue(_lines(spark, data_dir))


CATEGORY_YEARLY_REVENUE_SQL = """
SELECT year, product_category, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
WHERE year IS NOT NULL AND product_category IS NOT NULL
GROUP BY year, product_category ORDER BY year, product_category
"""


def covid_period_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per year from 2020 to 2022."""
    return metrics.covid_period_impact(_lines(spark, data_dir))


COVID_PERIOD_IMPACT_SQL = """
SELECT year, count(*)::BIGINT AS transactions FROM invoice_lines WHERE year BETWEEN 2020 AND 2022
GROUP BY year ORDER BY year
"""


def drought_year_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in each drought year (2018, 2019, 2020) that has lines."""
    return metrics.drought_year_impact(_lines(spark, data_dir))


DROUGHT_YEAR_IMPACT_SQL = """
SELECT year, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines WHERE year IN (2018, 2019, 2020)
GROUP BY year ORDER BY year
"""


def avg_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean selling price per year, 2 places."""
    return metrics.avg_price_trend(_lines(spark, data_dir))


AVG_PRICE_TREND_SQL = """
WITH c AS (SELECT year, sum(round(selling_price * 100)::HUGEINT) AS s, count(*) AS n FROM invoice_lines
           WHERE year IS NOT NULL GROUP BY year),
q AS (SELECT year, s // n AS q, s % n AS r, n FROM c)
SELECT year, (q + CASE WHEN 2 * r > n THEN 1 WHEN 2 * r = n THEN q % 2 ELSE 0 END)::DOUBLE / 100
       AS avg_selling_price
FROM q ORDER BY year
"""


def price_volatility_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of selling price per calendar month."""
    return metrics.price_volatility_by_month(_lines(spark, data_dir))


PRICE_VOLATILITY_BY_MONTH_SQL = """
SELECT year, month, stddev_samp(selling_price) AS price_std FROM invoice_lines
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month ORDER BY year, month
"""


def product_transaction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per product name as written."""
    return metrics.product_transaction_distribution(_lines(spark, data_dir))


PRODUCT_TRANSACTION_DISTRIBUTION_SQL = """
SELECT product_name, count(*)::BIGINT AS transactions FROM invoice_lines WHERE product_name IS NOT NULL
GROUP BY product_name ORDER BY transactions DESC, product_name
"""


def high_price_low_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and line count per product name, dearest first."""
    return metrics.high_price_low_volume_check(_lines(spark, data_dir))


HIGH_PRICE_LOW_VOLUME_CHECK_SQL = """
SELECT product_name, avg(selling_price) AS avg_price, count(*)::BIGINT AS transactions FROM invoice_lines
WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY avg_price DESC, product_name
"""


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product category, smallest first."""
    return metrics.category_revenue_share(_lines(spark, data_dir))


CATEGORY_REVENUE_SHARE_SQL = """
SELECT product_category, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
WHERE product_category IS NOT NULL GROUP BY product_category ORDER BY revenue, product_category
"""


def store_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category in the store-level sales table."""
    return metrics.revenue_by_category(read_table(spark, data_dir, "store_sales"), "category")


STORE_REVENUE_BY_CATEGORY_SQL = """
SELECT category, coalesce(sum(revenue), 0) AS revenue FROM store_sales WHERE category IS NOT NULL
GROUP BY category ORDER BY revenue DESC, category
"""


def revenue_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per season."""
    return metrics.revenue_by_season(_lines(spark, data_dir))


REVENUE_BY_SEASON_SQL = """
SELECT season, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines WHERE season IS NOT NULL
GROUP BY season ORDER BY revenue DESC, season
"""


def motor_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the Motor category per month of the year."""
    return metrics.category_monthly_revenue(_lines(spark, data_dir), "Motor")


MOTOR_MONTHLY_REVENUE_SQL = """
SELECT month, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
WHERE product_category = 'Motor' AND month IS NOT NULL GROUP BY month ORDER BY revenue, month
"""


def monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean selling price per calendar month, gaps kept."""
    return metrics.monthly_avg_price(_lines(spark, data_dir))


MONTHLY_AVG_PRICE_SQL = """
WITH b AS (SELECT date_trunc('month', min(invoice_date)) AS lo, date_trunc('month', max(invoice_date)) AS hi
           FROM invoice_lines),
spine AS (SELECT last_day(m::DATE) AS month_end FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS t(m)),
agg AS (SELECT last_day(invoice_date) AS month_end, avg(selling_price) AS avg_price FROM invoice_lines
        GROUP BY 1)
SELECT spine.month_end, agg.avg_price FROM spine LEFT JOIN agg USING (month_end) ORDER BY month_end
"""


def peak_season_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in each peak-season month (May to August), pooled over years."""
    return metrics.peak_season_transactions(_lines(spark, data_dir))


PEAK_SEASON_TRANSACTIONS_SQL = """
SELECT month, count(*)::BIGINT AS transactions FROM invoice_lines WHERE month IN (5, 6, 7, 8)
GROUP BY month ORDER BY month
"""


def category_price_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean selling price and revenue per product category."""
    return metrics.category_price_revenue(_lines(spark, data_dir))


CATEGORY_PRICE_REVENUE_SQL = """
SELECT product_category, avg(selling_price) AS avg_price, coalesce(sum(revenue), 0) AS revenue
FROM invoice_lines WHERE product_category IS NOT NULL GROUP BY product_category ORDER BY product_category
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names with the most revenue."""
    return metrics.top_products_by_revenue(_lines(spark, data_dir), 10)


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT product_name, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
           WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT row_number() OVER (ORDER BY revenue DESC, product_name)::BIGINT AS rank, product_name, revenue
FROM r ORDER BY rank LIMIT 10
"""


def top_products_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five product names with the most lines."""
    return metrics.top_products_by_transactions(_lines(spark, data_dir), 5)


TOP_PRODUCTS_BY_TRANSACTIONS_SQL = """
WITH r AS (SELECT product_name, count(*)::BIGINT AS transactions FROM invoice_lines
           WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT row_number() OVER (ORDER BY transactions DESC, product_name)::BIGINT AS rank, product_name, transactions
FROM r ORDER BY rank LIMIT 5
"""


def top_product_transaction_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines among the five most sold product names."""
    return metrics.top_product_transaction_percent(_lines(spark, data_dir), 5)


TOP_PRODUCT_TRANSACTION_PERCENT_SQL = """
WITH r AS (SELECT product_name, count(*)::BIGINT AS transactions FROM invoice_lines
           WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY transactions DESC, product_name LIMIT 5)
SELECT product_name, transactions, round_even(100.0 * transactions / sum(transactions) OVER (), 1) AS percent
FROM r ORDER BY transactions DESC, product_name
"""


def customer_transaction_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer type's percentage of invoice lines."""
    return metrics.customer_transaction_percent(_lines(spark, data_dir))


CUSTOMER_TRANSACTION_PERCENT_SQL = """
WITH r AS (SELECT customer_type, count(*)::BIGINT AS transactions FROM invoice_lines
           WHERE customer_type IS NOT NULL GROUP BY customer_type)
SELECT customer_type, transactions, round_even(100.0 * transactions / sum(transactions) OVER (), 1) AS percent
FROM r ORDER BY transactions DESC, customer_type
"""


def category_revenue_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product category's percentage of revenue."""
    return metrics.category_revenue_percent(_lines(spark, data_dir))


CATEGORY_REVENUE_PERCENT_SQL = """
WITH r AS (SELECT product_category, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
           WHERE product_category IS NOT NULL GROUP BY product_category)
SELECT product_category, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL
            ELSE round_even(100.0 * revenue / sum(revenue) OVER (), 1) END AS percent
FROM r ORDER BY revenue, product_category
"""


def top_product_revenue_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue among the five top-earning product names."""
    return metrics.top_product_revenue_percent(_lines(spark, data_dir), 5)


TOP_PRODUCT_REVENUE_PERCENT_SQL = """
WITH r AS (SELECT product_name, coalesce(sum(revenue), 0) AS revenue FROM invoice_lines
           WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY revenue DESC, product_name LIMIT 5)
SELECT product_name, revenue, round_even(100.0 * revenue / sum(revenue) OVER (), 1) AS percent
FROM r ORDER BY revenue DESC, product_name
"""


def preview_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines in arrival order."""
    return metrics.preview(_lines(spark, data_dir), 5)


PREVIEW_FIRST_LINES_SQL = """
SELECT * FROM invoice_lines
ORDER BY loaded_at NULLS FIRST, invoice_id NULLS FIRST, invoice_date NULLS FIRST, year NULLS FIRST,
         month NULLS FIRST, season NULLS FIRST, customer_type NULLS FIRST, brand NULLS FIRST,
         product_name NULLS FIRST, product_category NULLS FIRST, specification NULLS FIRST,
         quantity NULLS FIRST, mrp NULLS FIRST, selling_price NULLS FIRST, unit_cost NULLS FIRST,
         discount_pct NULLS FIRST, revenue NULLS FIRST, profit NULLS FIRST
LIMIT 5
"""


def price_cost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling price against unit cost for every line."""
    return metrics.price_cost_pairs(_lines(spark, data_dir))


PRICE_COST_PAIRS_SQL = """
SELECT invoice_id, product_category, selling_price, unit_cost, selling_price < unit_cost AS below_cost
FROM invoice_lines
"""


# ------------------------------------------------------------ distributions

def price_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of selling price per category."""
    return distribution.price_distribution_by_category(_lines(spark, data_dir))


PRICE_DISTRIBUTION_BY_CATEGORY_SQL = """
WITH q AS (
  SELECT product_category,
         quantile_cont(selling_price, 0.25) AS q1, quantile_cont(selling_price, 0.5) AS median,
         quantile_cont(selling_price, 0.75) AS q3
  FROM invoice_lines WHERE product_category IS NOT NULL GROUP BY product_category),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.product_category, f.q1, f.median, f.q3,
       min(l.selling_price) FILTER (WHERE l.selling_price BETWEEN f.lo AND f.hi) AS lower_whisker,
       max(l.selling_price) FILTER (WHERE l.selling_price BETWEEN f.lo AND f.hi) AS upper_whisker,
       count(*) FILTER (WHERE l.selling_price < f.lo OR l.selling_price > f.hi)::BIGINT AS n_outliers
FROM f JOIN invoice_lines l ON l.product_category = f.product_category
GROUP BY f.product_category, f.q1, f.median, f.q3 ORDER BY f.product_category
"""


def approx_price_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate selling-price quartiles per category, for very large data."""
    return distribution.approx_price_distribution_by_category(_lines(spark, data_dir))
