"""Table enrichment: calendar, inflation, dated price periods, demand factors.

All lookups are small rule tables joined by key after a row-count check, so
the large side never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.calendar import add_calendar_columns
from pricelens.functions.numeric import round_half_even, safe_ratio


def calendar_enrichment(lines: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Year, month and season from the date, and whether the stored fields agree."""
    derived = add_calendar_columns(lines, date_col, prefix="_d_")

    def same(c: str):
        return F.col(c).eqNullSafe(F.col(f"_d_{c}"))

    return derived.select(
        "invoice_id", "loaded_at",
        F.col("_d_year").alias("year"), F.col("_d_month").alias("month"), F.col("_d_season").alias("season"),
        (same("year") & same("month") & same("season")).alias("matches"))


def inflation_adjust(lines: DataFrame, rates: DataFrame, corrections: DataFrame, base_year: int = 2019,
                     price_cols: tuple[str, ...] = ("mrp", "selling_price")) -> DataFrame:
    """Add ``price_index`` and real (base-year) prices.

    ``price_index = (1 + annual_rate) ** (year - base_year) * correction``,
    the rate matched on category, the correction only in its own year (else 1).
    """
    rate_lookup = rates.select(F.col("category").alias("_rate_category"), "annual_rate")
    fix_lookup = corrections.select(F.col("year").alias("_fix_year"), "correction")
    joined = (lines.join(rate_lookup, F.col("product_category") == F.col("_rate_category"), "left")
              .join(fix_lookup, F.col("year") == F.col("_fix_year"), "left"))
    index = (F.pow(F.lit(1.0) + F.col("annual_rate"), (F.col("year") - F.lit(base_year)).cast("double"))
             * F.coalesce(F.col("correction"), F.lit(1.0)))
    out = joined.withColumn("price_index", index)
    return out.withColumns({f"real_{c}": F.try_divide(F.col(c), F.col("price_index")) for c in price_cols}).drop(
        "_rate_category", "annual_rate", "_fix_year", "correction")


def period_by_day(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Each of ``days`` (``_day``, no repeats) that a period covers, with the winning period (lowest priority).

    Only days that have lines are matched, so an open-ended period costs no
    more than a short one, and lines join on the date alone.
    """
    days = days.join(periods, F.col("_day").between(F.col("start_date"), F.col("end_date")))
    return days.groupBy("_day").agg(
        F.min_by(F.struct("period_id", "multiplier"), F.struct("priority", "period_id")).alias("_win")
    ).select("_day", F.col("_win.period_id").alias("period_id"), F.col("_win.multiplier").alias("multiplier"))


def apply_price_periods(lines: DataFrame, periods: DataFrame, date_col: str = "invoice_date",
                        price_col: str = "selling_price") -> DataFrame:
    """Multiply each line's price by its date's winning period; 1 without a match.

    Each line matches at most one day row, so lines are never duplicated.
    """
    lookup = period_by_day(periods, lines.select(F.col(date_col).alias("_day")).distinct())
    joined = lines.join(lookup, F.col(date_col) == F.col("_day"), "left").drop("_day")
    multiplier = F.coalesce(F.col("multiplier"), F.lit(1.0))
    return joined.withColumn("multiplier", multiplier).withColumn(
        "adjusted_price", F.col(price_col) * F.col("multiplier"))


def _join_factor(df: DataFrame, factors: DataFrame, kind: str, key, category_col: str, name: str) -> DataFrame:
    """Add column ``name``: the ``kind`` factor for ``key``, category-specific before general."""
    chosen = factors.filter(F.col("factor_kind") == kind)
    specific = chosen.filter(F.col("category").isNotNull()).select(
        F.col("factor_key").alias(f"{name}_sk"), F.col("category").alias(f"{name}_sc"),
        F.col("factor").alias(f"{name}_s"))
    general = chosen.filter(F.col("category").isNull()).select(
        F.col("factor_key").alias(f"{name}_gk"), F.col("factor").alias(f"{name}_g"))
    joined = (df.join(specific, (key == F.col(f"{name}_sk")) & (F.col(category_col) == F.col(f"{name}_sc")), "left")
              .join(general, key == F.col(f"{name}_gk"), "left"))
    value = F.coalesce(F.col(f"{name}_s"), F.col(f"{name}_g"), F.lit(1.0))
    return joined.withColumn(name, value).drop(f"{name}_sk", f"{name}_sc", f"{name}_s", f"{name}_gk", f"{name}_g")


def apply_demand_factors(sales: DataFrame, factors: DataFrame, quantity_col: str = "quantity_sold",
                         date_col: str = "date", category_col: str = "category") -> DataFrame:
    """Scale quantities by season, customer-type, year and promotion factors.

    Keys match exactly (the year as text, promotion as ``true``). A missing
    factor counts as 1; a category-specific factor beats a general one.
    """
    distinct = factors.dropDuplicates(["factor_kind", "factor_key", "category"])
    keys = {
        "season": F.col("season"),
        "customer_type": F.col("customer_type"),
        "year": F.year(F.col(date_col)).cast("string"),
        "promotion": F.when(F.col("promotion_flag"), F.lit("true")),
    }
    out = sales
    for kind, key in keys.items():
        out = _join_factor(out, distinct, kind, key, category_col, f"_{kind}_factor")
    factor = F.lit(1.0)
    for kind in keys:
        factor = factor * F.col(f"_{kind}_factor")
    out = out.withColumn("demand_factor", factor).drop(*[f"_{kind}_factor" for kind in keys])
    return out.withColumn("adjusted_quantity", F.col(quantity_col) * F.col("demand_factor"))


def segment_price_response(sales: DataFrame, sensitivities: DataFrame, k: float = 1.0) -> DataFrame:
    """Semi-log demand response to the price deviation, scaled by segment sensitivity.

    ``response = exp(-k * s * (actual/base - 1))``; ``s`` is 1 for segments
    without a sensitivity, the ratio null when the base price is 0.
    """
    lookup = sensitivities.select(F.col("customer_type").alias("_seg"), "sensitivity")
    joined = sales.join(lookup, F.col("customer_type") == F.col("_seg"), "left").drop("_seg")
    s = F.coalesce(F.col("sensitivity"), F.lit(1.0))
    ratio = safe_ratio(F.col("actual_price"), F.col("base_price"))
    out = joined.withColumns({"sensitivity": s, "price_ratio": ratio})
    out = out.withColumn("response", F.exp(F.lit(-k) * F.col("sensitivity") * (F.col("price_ratio") - 1)))
    return out.withColumn("expected_quantity", F.col("quantity_sold") * F.col("response"))


def add_line_economics(df: DataFrame) -> DataFrame:
    """Recompute price, revenue and profit from list price, discount, quantity and cost (2 places)."""
    price = round_half_even(F.col("mrp") * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0)), 2)
    revenue = round_half_even(F.col("quantity") * F.col("selling_price"), 2)
    profit = round_half_even(F.col("quantity") * (F.col("selling_price") - F.col("unit_cost")), 2)
    return df.withColumns({"calc_selling_price": price, "calc_revenue": revenue, "calc_profit": profit})


def line_economics_check(lines: DataFrame) -> DataFrame:
    """Recomputed line economics and whether the stored values agree with them."""
    calc = add_line_economics(lines)
    price_ok = F.abs(F.col("selling_price") - F.col("calc_selling_price")) <= F.greatest(
        F.lit(0.015), F.lit(0.0001) * F.abs(F.col("mrp")))
    revenue_ok = F.abs(F.col("revenue") - F.col("calc_revenue")) <= F.lit(0.015)
    profit_ok = F.col("unit_cost").isNull() | (F.abs(F.col("profit") - F.col("calc_profit")) <= F.lit(0.015))
    return calc.select("invoice_id", "loaded_at", "calc_selling_price", "calc_revenue", "calc_profit",
                       F.coalesce(price_ok & revenue_ok & profit_ok, F.lit(False)).alias("consistent"))
