"""Baseline, price optimisation and recommendation-report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens import config
from pricelens.operators import features, pricing, proposals, reporting
from pricelens.plans.demand_jobs import current_elasticities
from pricelens.plans.publish import publish, published
from pricelens.sources.readers import read_elasticities, read_optimized, read_table
from pricelens.sources.writers import write_optimized, write_recommendations

#: The tables that optimised prices follow from.
_INPUTS = ("invoice_lines", "pricing_rules")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pricing_rules")


def last_n_weeks_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines of the latest ten observed weeks, with their week id."""
    lines = features.add_week_id(_lines(spark, data_dir))
    return features.last_n_weeks(lines, config.BASELINE_WEEKS).drop("week_start_date")


_WEEKS_SQL = """
WITH k AS (SELECT *, invoice_date - CAST(((dayofweek(invoice_date) - 2 + 7) % 7) AS INTEGER) AS ws
           FROM invoice_lines),
w AS (SELECT *, (1 + (ws - min(ws) OVER ()) // 7)::BIGINT AS week_id FROM k),
top AS (SELECT DISTINCT week_id FROM w ORDER BY week_id DESC LIMIT 10),
recent AS (SELECT * FROM w WHERE week_id IN (SELECT week_id FROM top))
"""

LAST_N_WEEKS_LINES_SQL = _WEEKS_SQL + """
SELECT invoice_id, invoice_date, year, month, season, customer_type, brand, product_name, product_category,
       specification, quantity, mrp, selling_price, unit_cost, discount_pct, revenue, profit, loaded_at, week_id
FROM recent
"""


def baseline_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-ten-weeks baseline per product built from ``data_dir``."""
    return pricing.optimization_baseline(_lines(spark, data_dir), config.BASELINE_WEEKS)


def optimization_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base price, units and money per product over the latest ten observed weeks."""
    return baseline_from(spark, data_dir)


_SLUG_ID = ("trim(regexp_replace(lower(coalesce(product_name, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') || '__' || "
            "trim(regexp_replace(lower(coalesce(specification, 'nan')), '[^a-z0-9]+', '_', 'g'), '_')")

OPTIMIZATION_BASELINE_SQL = _WEEKS_SQL + f"""
SELECT {_SLUG_ID} AS product_id, product_category,
       CAST(trunc(avg(selling_price::DECIMAL(18,2))) AS BIGINT) AS base_price,
       CAST(trunc(sum(revenue::DECIMAL(18,2))) AS BIGINT) AS revenue,
       CAST(trunc(sum(profit::DECIMAL(18,2))) AS BIGINT) AS profit,
       CAST(trunc(sum(discount_pct::DECIMAL(18,2))) AS BIGINT) AS discount,
       sum(quantity)::BIGINT AS units_sold
FROM recent GROUP BY 1, 2
"""


def price_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest allowed price and lowest allowed units per product."""
    return pricing.price_caps(baseline_from(spark, data_dir), _rules(spark, data_dir))


PRICE_CAPS_SQL = f"""
WITH b AS ({OPTIMIZATION_BASELINE_SQL})
SELECT b.product_id, b.product_category, b.base_price, b.units_sold,
       b.base_price + least(r.max_abs_increase, r.max_pct_increase * b.base_price) AS max_price,
       b.units_sold * (1 - r.max_unit_drop) AS min_units, r.max_unit_drop
FROM b JOIN pricing_rules r ON lower(b.product_category) = r.category
"""


def optimized_prices(spark: SparkSession, data_dir: str, method: str = "search",
                     n_iterations: int = config.SEARCH_DRAWS, elasticities: DataFrame | None = None) -> DataFrame:
    """Recommend a price per product from its baseline and the given or the current elasticities."""
    if elasticities is None:
        elasticities = current_elasticities(spark, data_dir)
    priced = pricing.attach_elasticity(baseline_from(spark, data_dir), elasticities)
    return pricing.optimize_prices(priced, _rules(spark, data_dir), method, n_iterations)


def price_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-maximising price per product within its limits, written as the optimised table."""
    return publish(spark, optimized_prices(spark, data_dir), "price_optimization", "optimized", data_dir,
                   writer=write_optimized, inputs=_INPUTS)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved optimised table, computed and saved first where it is missing or older than its inputs."""
    saved = published(spark, "price_optimization", "optimized", data_dir, _INPUTS)
    return price_optimization(spark, data_dir) if saved is None else saved


def reprice_from_saved_elasticities(spark: SparkSession, data_dir: str, elasticities: str) -> DataFrame:
    """Recommend prices from the newest sales with the elasticity table that an earlier run saved at a path."""
    saved = read_elasticities(spark, elasticities)
    prices = pricing.attach_elasticity(optimized_prices(spark, data_dir, elasticities=saved), saved)
    return publish(spark, prices.select("product_id", "category", "price_elasticity", *prices.columns[2:-1]),
                   "reprice_from_saved_elasticities", "optimized", data_dir, writer=write_optimized)


def recommendation_follow_up(spark: SparkSession, data_dir: str, optimized: str, first_day: str, last_day: str) -> DataFrame:
    """How prices, units and revenue turned out between two days against the optimised table saved at a path."""
    report = reporting.recommendation_follow_up(read_optimized(spark, optimized), _lines(spark, data_dir), first_day, last_day)
    return publish(spark, report, "recommendation_follow_up", "follow_up", data_dir)


def price_optimization_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form revenue-maximising price per product within its limits (no random search)."""
    return optimized_prices(spark, data_dir, method="exact")


def pricing_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final recommendation report, checked against the guardrails, then written.

    The check and the report read the saved optimised table. Products that stay
    as they are break no guardrail: one with more returns than sales has
    negative units, which lie below the floor without having fallen.
    """
    optimized = current_prices(spark, data_dir)
    moved = optimized.where("optimized_price <> base_price or optimized_units <> base_units")
    reporting.assert_guardrails(reporting.guardrail_check(moved, _rules(spark, data_dir)))
    return publish(spark, reporting.recommendations(optimized), "pricing_recommendations", "recommendations", data_dir,
                   writer=write_recommendations)


def uplift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total actual against optimised revenue with the uplift ratio."""
    return reporting.uplift_summary(current_prices(spark, data_dir))


def uplift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against optimised revenue and uplift per category."""
    return reporting.uplift_by_category(current_prices(spark, data_dir))


def guardrail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price decreases, unit-floor breaches and cap breaches of the recommendations."""
    return reporting.guardrail_check(current_prices(spark, data_dir), _rules(spark, data_dir))


def risk_flagged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose recommended price change exceeds eight percent."""
    report = reporting.recommendations(current_prices(spark, data_dir))
    return reporting.risk_flagged_products(report, config.RISK_THRESHOLD)


def price_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted units and revenue for planners' proposed prices."""
    return pricing.price_what_if(read_table(spark, data_dir, "price_proposals"), baseline_from(spark, data_dir))


PRICE_WHAT_IF_SQL = f"""
WITH b AS ({OPTIMIZATION_BASELINE_SQL}),
p AS (SELECT DISTINCT ON (proposal_id) *, {_SLUG_ID} AS product_id FROM price_proposals),
j AS (SELECT p.proposal_id, p.product_id, b.base_price, b.units_sold AS base_units, p.proposed_price,
             p.assumed_elasticity AS e FROM p LEFT JOIN b USING (product_id, product_category)),
u AS (SELECT *, CASE WHEN proposed_price > 0 AND base_price > 0 AND base_units > 0 AND e IS NOT NULL
                     THEN base_units * pow(proposed_price / base_price, e) END AS predicted_units FROM j)
SELECT proposal_id, product_id, base_price, base_units, proposed_price, predicted_units,
       proposed_price * predicted_units AS predicted_revenue,
       proposed_price * predicted_units / (base_price * base_units) - 1 AS revenue_change_pct
FROM u
"""


def price_scenario_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit per category if all its prices rose or fell by the same percentage."""
    return pricing.price_scenarios(pricing.attach_elasticity(baseline_from(spark, data_dir), current_elasticities(spark, data_dir)))


def price_proposal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planners' proposed prices against the last price charged before each proposal and the category's limits."""
    return proposals.review_proposals(read_table(spark, data_dir, "price_proposals"), _lines(spark, data_dir), _rules(spark, data_dir))


PRICE_PROPOSAL_REVIEW_SQL = f"""
WITH l AS (SELECT {_SLUG_ID} AS product_id, product_category, invoice_date, avg(selling_price) AS price FROM invoice_lines GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT ON (proposal_id) *, {_SLUG_ID} AS product_id, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM price_proposals),
j AS (SELECT p.*, l.invoice_date AS last_sale_date, l.price AS last_price, r.max_unit_drop AS fall,
             CASE WHEN l.price > 0 THEN l.price END AS p0, CASE WHEN p.proposed_price > 0 THEN p.proposed_price END AS p1,
             least(r.max_abs_increase, r.max_pct_increase * l.price) AS rise
      FROM p ASOF LEFT JOIN l ON p.product_id = l.product_id AND p.product_category = l.product_category AND p.day > l.invoice_date
      JOIN pricing_rules r ON r.category = lower(p.product_category))
SELECT proposal_id, product_id, proposed_price, last_sale_date, last_price, p0 + rise AS max_price, p1 / p0 - 1 AS price_change_pct,
       pow(p1 / p0, assumed_elasticity) - 1 AS unit_change_pct, p1 <= p0 + rise + 1e-9 AS price_allowed,
       pow(p1 / p0, assumed_elasticity) - 1 >= -fall - 1e-9 AS volume_allowed
FROM j
"""
