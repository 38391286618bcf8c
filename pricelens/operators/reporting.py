"""Recommendation reporting: uplift, guardrails, change metrics and risk flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators.features import create_product_id
from pricelens.operators.pricing import attach_pricing_rules, max_price


def _uplift(base: str, optimized: str):
    return F.try_divide(F.col(optimized), F.col(base).cast("double")) - F.lit(1.0)


def uplift_summary(optimized: DataFrame) -> DataFrame:
    """Total actual against total optimised revenue and their ratio minus one."""
    totals = optimized.agg(F.sum("base_revenue").cast("long").alias("base_revenue"),
                           F.sum("optimized_revenue").alias("optimized_revenue"))
    return totals.withColumn("revenue_uplift_pct", _uplift("base_revenue", "optimized_revenue"))


def uplift_by_category(optimized: DataFrame) -> DataFrame:
    """The same totals and ratio per category (as written in the sales data)."""
    totals = optimized.groupBy("category").agg(F.sum("base_revenue").cast("long").alias("base_revenue"),
                                                F.sum("optimized_revenue").alias("optimized_revenue"))
    return totals.withColumn("uplift_pct", _uplift("base_revenue", "optimized_revenue")).orderBy("category")


def guardrail_check(optimized: DataFrame, rules: DataFrame,
                    floor: float = config.GUARDRAIL_UNIT_FLOOR) -> DataFrame:
    """Counts of price decreases, unit-floor breaches and (rounding) cap breaches.

    ``passed`` holds when no price falls and no product's units drop below
    ``floor`` times its base units.
    """
    ruled = attach_pricing_rules(optimized, rules, category_col="category")
    cap = max_price(F.col("base_price").cast("double"), F.col("max_abs_increase"), F.col("max_pct_increase"))
    agg = ruled.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(F.col("optimized_price") < F.col("base_price")).alias("price_decreases"),
        F.count_if(F.col("optimized_units") < F.lit(floor) * F.col("base_units")).alias("unit_floor_breaches"),
        F.count_if(F.col("optimized_price") > cap).alias("cap_breaches"),
    )
    return agg.select(*[F.col(c).cast("long") for c in agg.columns]).withColumn(
        "passed", (F.col("price_decreases") == 0) & (F.col("unit_floor_breaches") == 0))


def assert_guardrails(check: DataFrame) -> None:
    """Fail when the guardrail check did not pass (reads its single row)."""
    row = check.first()
    if row is None or not row["passed"]:
        raise AssertionError(f"pricing guardrails failed: {row.asDict() if row else 'no rows'}")


def add_change_metrics(optimized: DataFrame) -> DataFrame:
    """Add ``price_change``, ``price_change_pct`` (fraction) and ``unit_change_pct``."""
    change = (F.col("optimized_price") - F.col("base_price")).cast("long")
    return optimized.withColumns({
        "price_change": change,
        "price_change_pct": F.try_divide(change.cast("double"), F.col("base_price").cast("double")),
        "unit_change_pct": F.try_divide(F.col("optimized_units"), F.col("base_units").cast("double")) - F.lit(1.0),
    })


def add_risk_flag(df: DataFrame, threshold: float = config.RISK_THRESHOLD) -> DataFrame:
    """``risk_flag`` when the price moves by strictly more than ``threshold`` of base."""
    return df.withColumn("risk_flag", F.abs(F.col("price_change_pct")) > F.lit(threshold))


RECOMMENDATION_COLUMNS = (
    "product_id", "category", "base_price", "optimized_price", "price_change", "price_change_pct",
    "base_units", "optimized_units", "unit_change_pct", "base_revenue", "optimized_revenue",
    "revenue_change_pct",
)


def recommendations(optimized: DataFrame) -> DataFrame:
    """The 12-column recommendation report."""
    return add_change_metrics(optimized).select(*RECOMMENDATION_COLUMNS)


def risk_flagged_products(report: DataFrame, threshold: float = config.RISK_THRESHOLD) -> DataFrame:
    """Products whose recommended price changes by more than ``threshold`` of base."""
    return add_risk_flag(report, threshold).filter("risk_flag").select(
        "product_id", "category", "base_price", "optimized_price", "price_change_pct")


def recommendation_follow_up(optimized: DataFrame, lines: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Weekly units and revenue, and the mean price, from ``first_day`` to ``last_day`` beside what was recommended.

    ``optimized`` holds the sums of the baseline's weeks. A product without
    lines in those days has no actual price and sold nothing.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    weeks = (F.datediff(last, first) + 1) / 7
    sold = (create_product_id(lines.where(F.col("invoice_date").between(first, last)))
            .groupBy("product_id", F.col("product_category").alias("category"))
            .agg(F.avg("selling_price").alias("actual_price"), F.sum("quantity").alias("_units"), F.sum("revenue").alias("_revenue")))
    return optimized.join(sold, ["product_id", "category"], "left").select(
        "product_id", "category", "base_price", "optimized_price", "actual_price",
        (F.col("optimized_units") / config.BASELINE_WEEKS).alias("expected_weekly_units"),
        F.coalesce(F.col("_units") / weeks, F.lit(0.0)).alias("actual_weekly_units"),
        (F.col("optimized_revenue") / config.BASELINE_WEEKS).alias("expected_weekly_revenue"),
        F.coalesce(F.col("_revenue") / weeks, F.lit(0.0)).alias("actual_weekly_revenue"))
