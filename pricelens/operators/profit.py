"""The most profitable price of each product in each store, within its category's limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.operators.features import last_n_weeks
from pricelens.operators.pricing import attach_pricing_rules, max_price, simulate_units


def store_baseline(sales: DataFrame, n_weeks: int = config.BASELINE_WEEKS) -> DataFrame:
    """Base price (truncated mean), unit cost and units per product, store and category in the latest weeks."""
    recent = last_n_weeks(sales.select("product_id", "store_id", "category", "date", "actual_price", "cost", "quantity_sold"), n_weeks, "date")
    totals = recent.groupBy("product_id", "store_id", "category").agg(
        F.sum(F.col("actual_price").cast("decimal(18,2)")).alias("prices"), F.count(F.lit(1)).alias("lines"),
        F.avg("cost").alias("unit_cost"), F.sum("quantity_sold").alias("base_units"))
    return totals.select("product_id", "store_id", "category", F.expr("prices div lines").cast("long").alias("base_price"), "unit_cost", "base_units")


def most_profitable_price(p0: Column, cost: Column, e: Column, top: Column) -> Column:
    """The price from ``p0`` to ``top`` with the greatest ``(p - cost) * p ** e``, the lowest of equal ones.

    Profit has one turning point, at ``e * cost / (1 + e)``. It is a maximum
    for elastic demand (e < -1) and a minimum otherwise, where one of the two
    bounds is best.
    """
    turn = F.try_divide(e * cost, 1 + e)
    profit_at_top = (top - cost) * F.pow(F.try_divide(top, p0), e)
    return (F.when(e < -1, F.greatest(p0, F.least(top, turn)))
            .when(e == -1, F.when(cost > 0, top).otherwise(p0))
            .when(profit_at_top > p0 - cost, top).otherwise(p0))


def optimize_store_prices(baseline: DataFrame, elasticities: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend a price per row of ``baseline`` that maximises profit under constant-elasticity demand.

    Prices never fall, rise no further than the category's limits and keep the
    units above its floor. The base price stays where there is no elasticity or
    the base price or units are not positive. A category without rules fails
    the job. The reported price is rounded half to even; units and profit
    follow from the unrounded one.
    """
    joined = baseline.join(elasticities.select("product_id", "category", "price_elasticity"), ["product_id", "category"], "left")
    ruled = attach_pricing_rules(joined, rules, "category")
    p0, q0, e, cost = (F.col(c).cast("double") for c in ("base_price", "base_units", "price_elasticity", "unit_cost"))
    fewest = F.greatest(1 - F.col("max_unit_drop"), F.lit(0.0))
    by_units = F.when(e < 0, p0 * F.pow(fewest, F.try_divide(F.lit(1.0), e))).otherwise(float("inf"))
    top = F.greatest(p0, F.least(max_price(p0, F.col("max_abs_increase"), F.col("max_pct_increase")), by_units))
    keep = e.isNull() | (p0 <= 0) | (q0 <= 0)
    priced = ruled.withColumn("price", F.when(keep, p0).otherwise(most_profitable_price(p0, cost, e, top)))
    price = F.col("price")
    units = F.when(price == p0, q0).otherwise(simulate_units(p0, q0, e, price))
    return priced.select(
        "product_id", "store_id", "category", "base_price", F.bround(price, 0).cast("long").alias("optimized_price"), "unit_cost", "base_units",
        units.alias("optimized_units"), ((p0 - cost) * q0).alias("base_profit"), ((price - cost) * units).alias("optimized_profit"))
