"""Baseline, price limits and the constrained revenue-maximising price.

Prices are searched per product with column expressions on the product
table itself (arrays of candidate prices evaluated inside each row), so the
search adds no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions.draws import uniform_draw
from pricelens.operators.features import create_product_id, last_n_weeks
from pricelens.sources import schemas


def default_pricing_rules(spark: SparkSession) -> DataFrame:
    """The default per-category limits as a rules table."""
    return spark.createDataFrame(list(config.DEFAULT_PRICING_RULES), schema=schemas.PRICING_RULES)


def _money_sum(name: str) -> Column:
    """Exact sum of a two-decimal money column."""
    return F.sum(F.col(name).cast("decimal(18,2)"))


def optimization_baseline(lines: DataFrame, n_weeks: int = config.BASELINE_WEEKS,
                          date_col: str = "invoice_date", since: str | None = None) -> DataFrame:
    """Per (product_id, product_category) over the latest ``n_weeks`` weeks of the table.

    ``base_price`` is the mean line price, ``revenue``, ``profit`` and
    ``discount`` (a sum of percentages) are totals, each truncated toward zero;
    ``units_sold`` sums quantity. Money is summed as exact decimals so the
    truncation does not depend on summation order.

    ``since`` (a date known to lie before the latest ``n_weeks`` observed
    weeks) adds a literal date filter that date-partitioned or date-sorted
    tables can prune on before the latest weeks are even looked up.
    """
    if since is not None:
        lines = lines.filter(F.col(date_col) >= F.lit(since).cast("date"))
    recent = last_n_weeks(lines.select("product_name", "specification", "product_category", date_col,
                                       "selling_price", "revenue", "profit", "discount_pct", "quantity"),
                          n_weeks, date_col)
    keyed = create_product_id(recent)
    agg = keyed.groupBy("product_id", "product_category").agg(
        _money_sum("selling_price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_n"),
        _money_sum("revenue").alias("_revenue"),
        _money_sum("profit").alias("_profit"),
        _money_sum("discount_pct").alias("_discount"),
        F.sum("quantity").alias("units_sold"),
    )
    return agg.select(
        "product_id", "product_category",
        F.expr("_price_sum div _n").cast("long").alias("base_price"),
        F.col("_revenue").cast("long").alias("revenue"),
        F.col("_profit").cast("long").alias("profit"),
        F.col("_discount").cast("long").alias("discount"),
        F.col("units_sold").cast("long").alias("units_sold"),
    )


def optimization_dataprep(lines: DataFrame, date_col: str = "invoice_date",
                          n_weeks: int = config.BASELINE_WEEKS) -> DataFrame:
    """Keys, weeks and the latest-weeks baseline per product (same as ``optimization_baseline``)."""
    return optimization_baseline(lines, n_weeks, date_col)


def attach_elasticity(baseline: DataFrame, elasticities: DataFrame) -> DataFrame:
    """Left join that adds only ``price_elasticity`` (null for products without one)."""
    return baseline.join(elasticities.select("product_id", "price_elasticity"), "product_id", "left")


def attach_pricing_rules(df: DataFrame, rules: DataFrame, category_col: str = "product_category") -> DataFrame:
    """Add the limits of each row's lower-cased category; a category without rules fails the job.

    The failure is raised from the category column and every limit column,
    so any output that carries the category or uses a limit reports the
    missing category by name.
    """
    limits = ("max_abs_increase", "max_pct_increase", "max_unit_drop")
    lookup = rules.select(F.col("category").alias("_rule_category"), *limits)
    joined = df.join(lookup, F.lower(F.col(category_col)) == F.col("_rule_category"), "left")
    missing = F.col("_rule_category").isNull()
    error = F.raise_error(F.concat(F.lit("no pricing rule for category: "),
                                   F.coalesce(F.col(category_col), F.lit("null"))))
    checked = {c: F.when(missing, error).otherwise(F.col(c)).cast("double") for c in limits}
    checked[category_col] = F.when(missing, error).otherwise(F.col(category_col)).cast("string")
    return joined.withColumns(checked).drop("_rule_category")


def max_price(base_price: Column, max_abs_increase: Column, max_pct_increase: Column) -> Column:
    """Highest allowed price: ``p0 + min(max_abs_increase, max_pct_increase * p0)``."""
    return base_price + F.least(max_abs_increase, max_pct_increase * base_price)


def price_caps(baseline: DataFrame, rules: DataFrame) -> DataFrame:
    """Highest allowed price and lowest allowed units per product from its category rules."""
    ruled = attach_pricing_rules(baseline, rules)
    p0 = F.col("base_price").cast("double")
    return ruled.select(
        "product_id", "product_category", "base_price", "units_sold",
        max_price(p0, F.col("max_abs_increase"), F.col("max_pct_increase")).alias("max_price"),
        (F.col("units_sold") * (F.lit(1.0) - F.col("max_unit_drop"))).alias("min_units"),
        "max_unit_drop",
    )


def simulate_units(base_price: Column, base_units: Column, elasticity: Column, price: Column) -> Column:
    """Constant-elasticity demand: ``q0 * (p / p0) ** e``."""
    return base_units * F.pow(F.try_divide(price, base_price), elasticity)


def simulate_revenue(df: DataFrame, price_col: str = "new_price", base_price_col: str = "base_price",
                     base_units_col: str = "base_units", elasticity_col: str = "price_elasticity") -> DataFrame:
    """Add ``simulated_units`` and ``simulated_revenue`` for a proposed price column."""
    units = simulate_units(F.col(base_price_col).cast("double"), F.col(base_units_col).cast("double"),
                           F.col(elasticity_col), F.col(price_col))
    return df.withColumns({"simulated_units": units, "simulated_revenue": F.col(price_col) * units})


def _searched_price(p0: Column, q0: Column, e: Column, cap: Column, floor_units: Column,
                    key: Column, n_draws: int, seed: int) -> Column:
    """Best of ``n_draws`` hashed uniform prices on [p0, cap) meeting the volume floor.

    Returns the winning unrounded price, or p0 when no draw beats base revenue.
    Revenue ties go to the earliest draw.
    """
    base_revenue = p0 * q0

    def candidate(i: Column) -> Column:
        price = p0 + uniform_draw(seed, key, i) * (cap - p0)
        units = q0 * F.pow(F.try_divide(price, p0), e)
        return F.struct(price.alias("price"), units.alias("units"), (price * units).alias("revenue"),
                        (-i).alias("order"))

    draws = F.transform(F.sequence(F.lit(1), F.lit(n_draws)), candidate)
    admissible = F.filter(draws, lambda c: (c["units"] >= floor_units) & (c["revenue"] > base_revenue))
    ranked = F.transform(admissible, lambda c: F.struct(c["revenue"].alias("revenue"),
                                                        c["order"].alias("order"),
                                                        c["price"].alias("price")))
    return F.coalesce(F.array_max(ranked)["price"], p0)


def _exact_price(p0: Column, e: Column, cap: Column, drop: Column) -> Column:
    """Revenue ``p0*q0*(p/p0)^(1+e)`` is monotone in p, so the optimum is a bound.

    Elastic demand (e <= -1) keeps p0; positive e goes to the cap; in between
    the price rises until the volume floor or the cap binds.
    """
    # Near e = 0 the volume bound grows without limit (to infinity), and the cap binds.
    volume_bound = p0 * F.pow(F.lit(1.0) - drop, F.try_divide(F.lit(1.0), e))
    return (F.when(e <= -1, p0)
            .when(e >= 0, cap)
            .otherwise(F.least(cap, volume_bound)))


def optimize_prices(df: DataFrame, rules: DataFrame, method: str = "search",
                    n_iterations: int = config.SEARCH_DRAWS, seed: int = config.SEARCH_SEED) -> DataFrame:
    """Recommend a price per product within its category's limits.

    Input columns: ``product_id``, ``product_category``, ``base_price``,
    ``units_sold``, ``revenue`` and ``price_elasticity``. ``method="search"``
    keeps the best of ``n_iterations`` repeatable uniform draws;
    ``method="exact"`` takes the closed-form optimum. The base price stays when
    the elasticity is missing or the base price or units are not positive.
    The reported price is rounded half to even; units and revenue use the
    unrounded price. ``revenue_change_pct`` compares with base price x base
    units, ``base_revenue`` is the actual revenue.
    """
    ruled = attach_pricing_rules(df, rules)
    p0 = F.col("base_price").cast("double")
    q0 = F.col("units_sold").cast("double")
    e = F.nanvl(F.col("price_elasticity").cast("double"), F.lit(None).cast("double"))
    # Rules never lower a price: a negative limit leaves the base price as the cap.
    cap = F.greatest(max_price(p0, F.col("max_abs_increase"), F.col("max_pct_increase")), p0)
    drop = F.col("max_unit_drop")
    if method == "search":
        best = _searched_price(p0, q0, e, cap, q0 * (F.lit(1.0) - drop), F.col("product_id"),
                               n_iterations, seed)
    elif method == "exact":
        best = _exact_price(p0, e, cap, drop)
    else:
        raise ValueError(f"unknown method {method!r}")
    keep_base = e.isNull() | (p0 <= 0) | (q0 <= 0)
    price = F.when(keep_base, p0).otherwise(best)
    priced = ruled.withColumn("_price", price)
    units = F.when(F.col("_price") == p0, q0).otherwise(q0 * F.pow(F.try_divide(F.col("_price"), p0), e))
    priced = priced.withColumn("_units", units)
    revenue = F.col("_price") * F.col("_units")
    rounded = F.when(F.col("_price") == p0, F.col("base_price")).otherwise(F.bround(F.col("_price"), 0).cast("long"))
    return priced.select(
        "product_id",
        F.col("product_category").alias("category"),
        F.col("base_price").cast("long").alias("base_price"),
        rounded.alias("optimized_price"),
        F.col("units_sold").cast("long").alias("base_units"),
        F.col("_units").alias("optimized_units"),
        F.col("revenue").cast("long").alias("base_revenue"),
        revenue.alias("optimized_revenue"),
        F.try_divide(revenue, p0 * q0).alias("_ratio"),
    ).withColumn("revenue_change_pct", F.col("_ratio") - F.lit(1.0)).drop("_ratio")


def price_what_if(proposals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Predicted units and revenue for proposed prices from each product's baseline.

    Repeated proposals collapse to one row. Predictions are null when the
    price, elasticity or baseline is missing or not positive.
    """
    unique = proposals.dropDuplicates(["proposal_id"]).transform(create_product_id)
    joined = unique.join(
        baseline.select("product_id", "product_category", "base_price", F.col("units_sold").alias("base_units")),
        ["product_id", "product_category"], "left")
    p, e = F.col("proposed_price"), F.col("assumed_elasticity")
    p0, q0 = F.col("base_price").cast("double"), F.col("base_units").cast("double")
    ok = p.isNotNull() & e.isNotNull() & p0.isNotNull() & q0.isNotNull() & (p > 0) & (p0 > 0) & (q0 > 0)
    units = F.when(ok, q0 * F.pow(F.try_divide(p, p0), e))
    revenue = p * units
    return joined.select(
        "proposal_id", "product_id", "base_price", "base_units", F.col("proposed_price"),
        units.alias("predicted_units"), revenue.alias("predicted_revenue"),
        (F.try_divide(revenue, p0 * q0) - F.lit(1.0)).alias("revenue_change_pct"),
    )


def price_scenarios(priced: DataFrame, changes: Sequence[int] = (-10, -5, 0, 5, 10)) -> DataFrame:
    """Units, revenue and profit per category if all its prices changed by each of ``changes`` percent.

    ``priced`` is the baseline with elasticities. Costs grow with the units.
    Products without an elasticity or without a positive price and units stay
    as they are in every scenario.
    """
    p0, q0 = F.col("base_price").cast("double"), F.col("units_sold").cast("double")
    e = F.nanvl(F.col("price_elasticity").cast("double"), F.lit(None).cast("double"))
    moves = e.isNotNull() & (p0 > 0) & (q0 > 0)
    ratio = 1 + F.col("price_change_percent") / 100
    price = F.when(moves, p0 * ratio).otherwise(p0)
    growth = F.when(moves, F.pow(ratio, e)).otherwise(1.0)
    cost = (F.col("revenue") - F.col("profit")).cast("double")
    each = priced.withColumn("price_change_percent", F.explode(F.array(*(F.lit(c).cast("long") for c in changes))))
    return each.groupBy("product_category", "price_change_percent").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum(q0 * growth).alias("units"), F.sum(p0 * q0).alias("base_revenue"),
        F.sum(price * q0 * growth).alias("new_revenue"), F.sum(p0 * q0 - cost).alias("base_profit"),
        F.sum((price * q0 - cost) * growth).alias("new_profit")).select(
        "product_category", "price_change_percent", "n_products", "units", "base_revenue", F.col("new_revenue").alias("revenue"),
        "base_profit", F.col("new_profit").alias("profit"))
