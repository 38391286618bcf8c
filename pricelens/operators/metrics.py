"""Descriptive sales metrics: counts, revenue and prices by customer, product and time.

Every metric is a grouped reduction that Spark runs as a partial aggregate
before the shuffle and a final aggregate after it, so a hot key costs one
partial row per task. Null keys are left out, and a group whose values are
all null sums to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions.numeric import exact_percent, round_half_even
from pricelens.operators.features import add_week_id


def _total(value: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def _count() -> Column:
    return F.count(F.lit(1))


def exact_mean(name: str) -> Column:
    """Mean of a two-decimal money column as an exact decimal, independent of summation order."""
    return F.sum(F.col(name).cast("decimal(18,2)")) / F.count(F.col(name))


def grouped_total(df: DataFrame, keys: Sequence[str], value: str = "revenue", out: str = "revenue") -> DataFrame:
    """Sum of ``value`` per non-null key combination (0 for all-null groups)."""
    kept = df.select(*keys, value).dropna(subset=list(keys))
    return kept.groupBy(*keys).agg(_total(value).alias(out))


def grouped_count(df: DataFrame, keys: Sequence[str], out: str = "transactions") -> DataFrame:
    """Row count per non-null key combination."""
    return df.select(*keys).dropna(subset=list(keys)).groupBy(*keys).agg(_count().alias(out))


def customer_transaction_share(df: DataFrame) -> DataFrame:
    """Lines per customer type, most first."""
    return grouped_count(df, ["customer_type"]).orderBy(F.desc("transactions"), "customer_type")


def customer_revenue_share(df: DataFrame) -> DataFrame:
    """Revenue per customer type, largest first (totals, not fractions)."""
    return grouped_total(df, ["customer_type"]).orderBy(F.desc("revenue"), "customer_type")


def product_revenue_share(df: DataFrame) -> DataFrame:
    """Revenue per product name exactly as written, largest first."""
    return grouped_total(df, ["product_name"]).orderBy(F.desc("revenue"), "product_name")


def yearly_transactions(df: DataFrame) -> DataFrame:
    """Lines per year."""
    return grouped_count(df, ["year"]).orderBy("year")


def monthly_transactions(df: DataFrame) -> DataFrame:
    """Lines per month of the year, pooled over years."""
    return grouped_count(df, ["month"]).orderBy("month")


def category_yearly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per (year, product category)."""
    return grouped_total(df, ["year", "product_category"]).orderBy("year", "product_category")


def covid_period_impact(df: DataFrame, start_year: int = config.REPORT_COVID_YEARS[0],
                        end_year: int = config.REPORT_COVID_YEARS[1]) -> DataFrame:
    """Lines per year within [start_year, end_year]; years without lines give no row."""
    return yearly_transactions(df.filter(F.col("year").between(start_year, end_year)))


def drought_year_impact(df: DataFrame, drought_years: Sequence[int] = config.REPORT_DROUGHT_YEARS) -> DataFrame:
    """Revenue in each listed year that has lines."""
    return grouped_total(df.filter(F.col("year").isin(*drought_years)), ["year"]).orderBy("year")


def avg_price_trend(df: DataFrame) -> DataFrame:
    """Unweighted mean selling price per year, rounded half to even to 2 places."""
    return (df.filter(F.col("year").isNotNull()).groupBy("year")
            .agg(round_half_even(exact_mean("selling_price"), 2).alias("avg_selling_price"))
            .orderBy("year"))


def price_volatility_by_month(df: DataFrame) -> DataFrame:
    """Sample standard deviation of selling price per (year, month); null for one line."""
    return (df.dropna(subset=["year", "month"]).groupBy("year", "month")
            .agg(F.stddev_samp("selling_price").alias("price_std")).orderBy("year", "month"))


def product_transaction_distribution(df: DataFrame) -> DataFrame:
    """Lines per product name exactly as written, most first."""
    return grouped_count(df, ["product_name"]).orderBy(F.desc("transactions"), "product_name")


def high_price_low_volume_check(df: DataFrame) -> DataFrame:
    """Mean selling price and line count per product name, dearest first."""
    return (df.filter(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(F.avg("selling_price").alias("avg_price"), _count().alias("transactions"))
            .orderBy(F.desc("avg_price"), "product_name"))


def category_revenue_share(df: DataFrame) -> DataFrame:
    """Revenue per product category, smallest first."""
    return grouped_total(df, ["product_category"]).orderBy("revenue", "product_category")


def revenue_by_category(df: DataFrame, category_col: str = "category") -> DataFrame:
    """Revenue per category (store-level layout by default), largest first."""
    return grouped_total(df, [category_col]).orderBy(F.desc("revenue"), category_col)


def revenue_by_season(df: DataFrame) -> DataFrame:
    """Revenue per season, largest first."""
    return grouped_total(df, ["season"]).orderBy(F.desc("revenue"), "season")


def category_monthly_revenue(df: DataFrame, category: str = "Motor") -> DataFrame:
    """Revenue per month of the year for one exact category, smallest first."""
    rows = df.filter(F.col("product_category") == F.lit(category))
    return grouped_total(rows, ["month"]).orderBy("revenue", "month")


def motor_pump_monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue of the Motor category per month of the year, smallest first."""
    return category_monthly_revenue(df, "Motor")


def monthly_avg_price(df: DataFrame, date_col: str = "invoice_date", value: str = "selling_price") -> DataFrame:
    """Mean price per calendar month from the first to the last month, gaps kept as nulls.

    The month spine comes from the table's date range (one row), so the left
    join adds a row for every month in between, sold or not.
    """
    monthly = (df.select(F.last_day(F.col(date_col)).alias("month_end"), value)
               .groupBy("month_end").agg(F.avg(value).alias("avg_price")))
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    spine = bounds.select(F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return spine.join(monthly, "month_end", "left").orderBy("month_end")


def peak_season_transactions(df: DataFrame, months: Sequence[int] = config.PEAK_SEASON_MONTHS) -> DataFrame:
    """Lines per listed month (pooled over years); a month without lines gives no row."""
    return monthly_transactions(df.filter(F.col("month").isin(*months)))


def category_price_revenue(df: DataFrame) -> DataFrame:
    """Mean selling price and total revenue per product category."""
    return (df.filter(F.col("product_category").isNotNull()).groupBy("product_category")
            .agg(F.avg("selling_price").alias("avg_price"), _total("revenue").alias("revenue"))
            .orderBy("product_category"))


def share_of_total(df: DataFrame, value_col: str, out: str = "percent", places: int = 1) -> DataFrame:
    """Each row's percentage of the column total over the rows given (null when the total is 0).

    Meant for aggregated results (one row per customer type, category or top
    product), whose row count is bounded by the number of groups: the total
    is a window over that small table, so the underlying lines are scanned once.
    """
    total = F.sum(F.col(value_col).cast("decimal(38,12)")).over(Window.partitionBy())
    return df.withColumn(out, exact_percent(F.col(value_col), total, places))


def _top(df: DataFrame, n: int, value: str, key: str) -> DataFrame:
    top = df.orderBy(F.desc(value), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("long")
    return top.withColumn("rank", rank)


def top_products_by_revenue(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most revenue, rank 1 first; ties by name."""
    return _top(product_revenue_share(df), n, "revenue", "product_name").select(
        "rank", "product_name", "revenue")


def top_products_by_transactions(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the most lines, rank 1 first; ties by name."""
    return _top(product_transaction_distribution(df), n, "transactions", "product_name").select(
        "rank", "product_name", "transactions")


def customer_revenue_percent(df: DataFrame) -> DataFrame:
    """Revenue per customer type with its percentage of the total."""
    totals = grouped_total(df, ["customer_type"])
    return share_of_total(totals, "revenue").orderBy(F.desc("revenue"), "customer_type")


def customer_transaction_percent(df: DataFrame) -> DataFrame:
    """Lines per customer type with each type's percentage of all typed lines."""
    counts = grouped_count(df, ["customer_type"])
    return share_of_total(counts, "transactions").orderBy(F.desc("transactions"), "customer_type")


def category_revenue_percent(df: DataFrame) -> DataFrame:
    """Revenue per product category with each category's percentage of the total."""
    totals = grouped_total(df, ["product_category"])
    return share_of_total(totals, "revenue").orderBy("revenue", "product_category")


def top_product_revenue_percent(df: DataFrame, n: int = 5) -> DataFrame:
    """Revenue of the ``n`` top-earning product names and each one's share of those ``n``."""
    top = top_products_by_revenue(df, n).select("product_name", "revenue")
    return share_of_total(top, "revenue").orderBy(F.desc("revenue"), "product_name")


def top_product_transaction_percent(df: DataFrame, n: int = 5) -> DataFrame:
    """Lines of the ``n`` most sold product names and each one's share of those ``n``."""
    top = top_products_by_transactions(df, n).select("product_name", "transactions")
    return share_of_total(top, "transactions").orderBy(F.desc("transactions"), "product_name")


def preview(df: DataFrame, n: int = 5, first: Sequence[str] = ("loaded_at", "invoice_id")) -> DataFrame:
    """The first ``n`` rows in arrival order, ties broken by every other column (nulls first)."""
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in (*first, *rest)]).limit(n)


def price_cost_pairs(df: DataFrame) -> DataFrame:
    """Selling price against unit cost per line, with a below-cost flag (null without a cost)."""
    return df.select("invoice_id", "product_category", "selling_price", "unit_cost",
                     (F.col("selling_price") < F.col("unit_cost")).alias("below_cost"))


def competitor_price_gap(sales: DataFrame, noise: float = 1e-6) -> DataFrame:
    """Mean own and competitor price per product and week, and the share of weeks priced above competitors.

    Only rows with an observed competitor price count. A gap smaller than
    ``noise`` is no gap.
    """
    gap = F.col("own_price") - F.col("competitor_price")
    weekly = (add_week_id(sales.select("product_id", "date", "actual_price", "competitor_price"), date_col="date")
              .where("competitor_price is not null").groupBy("product_id", "week_id")
              .agg(F.avg("actual_price").alias("own_price"), F.avg("competitor_price").alias("competitor_price"))
              .withColumn("price_gap", F.when(F.abs(gap) < noise, F.lit(0.0)).otherwise(gap)))
    above = F.col("price_gap") > 0
    return weekly.withColumns({
        "price_gap_pct": F.try_divide("price_gap", "competitor_price"),
        "is_above": above,
        "weeks_above_share": F.avg(above.cast("double")).over(Window.partitionBy("product_id")),
    })
