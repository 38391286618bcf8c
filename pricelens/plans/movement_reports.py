"""Reports on how sales move: subtotals, causes of change, unusual weeks, active buyers and differences between table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import buyers, movements, versions
from pricelens.plans.publish import publish
from pricelens.sources.readers import read_path, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit by category, customer type and season, with subtotals up to the grand total."""
    return movements.revenue_subtotals(_lines(spark, data_dir))


REVENUE_SUBTOTALS_SQL = """
WITH g AS (
  SELECT CASE grouping(product_category, customer_type, season) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END::BIGINT AS level,
         product_category, customer_type, season, count(*)::BIGINT AS n_lines, sum(revenue) AS revenue, sum(profit) AS profit
  FROM invoice_lines GROUP BY ROLLUP (product_category, customer_type, season))
SELECT g.*, g.profit / nullif(g.revenue, 0) AS profit_margin, g.revenue / nullif(up.revenue, 0) AS share_of_parent
FROM g LEFT JOIN g up ON up.level = g.level - 1 AND (up.level = 0 OR up.product_category IS NOT DISTINCT FROM g.product_category)
                     AND (up.level < 2 OR up.customer_type IS NOT DISTINCT FROM g.customer_type)
"""


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue change against the same quarter a year earlier, by prices, volumes, new and lost products."""
    return movements.revenue_change_drivers(_lines(spark, data_dir))


_SLUG_ID = ("trim(regexp_replace(lower(coalesce(product_name, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') || '__' || "
            "trim(regexp_replace(lower(coalesce(specification, 'nan')), '[^a-z0-9]+', '_', 'g'), '_')")

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH s AS (SELECT {_SLUG_ID} AS product_id, product_category, CAST(date_trunc('quarter', invoice_date) AS DATE) AS quarter_start,
                  sum(quantity) AS q, sum(revenue) AS r FROM invoice_lines GROUP BY 1, 2, 3),
before AS (SELECT product_id, product_category, CAST(quarter_start + INTERVAL 1 YEAR AS DATE) AS quarter_start, q, r FROM s),
j AS (SELECT product_category, quarter_start, s.q IS NOT NULL AS here, b.q IS NOT NULL AS there, coalesce(s.q, 0) AS q1, coalesce(s.r, 0) AS r1,
             coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0, coalesce(s.q, 0) > 0 AND coalesce(b.q, 0) > 0 AS stays
      FROM s FULL JOIN before b USING (product_id, product_category, quarter_start)),
e AS (SELECT product_category, quarter_start, sum(r1) AS revenue, sum(r0) AS previous_revenue,
             sum((r1 / q1 - r0 / q0) * q1) FILTER (WHERE stays) AS price_effect, sum((q1 - q0) * r0 / q0) FILTER (WHERE stays) AS volume_effect,
             sum(r1) FILTER (WHERE NOT stays) AS new_product_effect, -sum(r0) FILTER (WHERE NOT stays) AS lost_product_effect
      FROM j GROUP BY 1, 2 HAVING bool_or(here) AND bool_or(there))
SELECT product_category, quarter_start, revenue, previous_revenue,
       CASE WHEN abs(price_effect) >= 0.0001 THEN price_effect ELSE 0 END AS price_effect,
       CASE WHEN abs(volume_effect) >= 0.0001 THEN volume_effect ELSE 0 END AS volume_effect,
       CASE WHEN abs(new_product_effect) >= 0.0001 THEN new_product_effect ELSE 0 END AS new_product_effect,
       CASE WHEN abs(lost_product_effect) >= 0.0001 THEN lost_product_effect ELSE 0 END AS lost_product_effect
FROM e
"""


def unusual_sales_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product sold far more or less than in the ten weeks before."""
    return movements.unusual_sales_weeks(_lines(spark, data_dir))


UNUSUAL_SALES_WEEKS_SQL = f"""
WITH s AS (SELECT {_SLUG_ID} AS product_id, invoice_date - CAST(((dayofweek(invoice_date) - 2 + 7) % 7) AS INTEGER) AS ws, quantity FROM invoice_lines),
p AS (SELECT product_id, min(ws) AS first_week, (SELECT max(ws) FROM s) AS last_week FROM s GROUP BY 1),
c AS (SELECT product_id, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS ws FROM p),
q AS (SELECT c.product_id, c.ws, coalesce(sum(s.quantity), 0)::HUGEINT AS q FROM c LEFT JOIN s ON s.product_id = c.product_id AND s.ws = c.ws GROUP BY 1, 2),
f AS (SELECT *, count(*) OVER w AS n, sum(q) OVER w AS total, sum(q * q) OVER w AS squares
      FROM q WINDOW w AS (PARTITION BY product_id ORDER BY ws ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT product_id, ws AS week_start_date, q::BIGINT AS quantity, total / 10 AS expected_quantity, sqrt((squares - total * total / 10) / 9) AS quantity_std,
       CASE WHEN 10 * q > total THEN 'high' ELSE 'low' END AS direction
FROM f WHERE n = 10 AND (10 * q - total) * (10 * q - total) > 10 * (10 * squares - total * total)
"""


def active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers in the last week, month and year before each day, from saved daily summaries."""
    summaries = publish(spark, buyers.daily_buyers(read_table(spark, data_dir, "orders")), "active_buyers", "daily_buyers", data_dir)
    return buyers.active_buyers(summaries)


def sales_table_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Invoice lines that were added, removed or changed between two versions of the sales table, saved at two paths."""
    return versions.table_changes(read_path(spark, before, "invoice_lines"), read_path(spark, after, "invoice_lines"), "invoice_id", "revenue")
