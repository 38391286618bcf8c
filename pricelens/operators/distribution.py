"""Distributions: box-plot statistics per category and an equal-width histogram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def price_distribution_by_category(df: DataFrame, value: str = "selling_price",
                                   group: str = "product_category") -> DataFrame:
    """Exact quartiles (linear interpolation), whiskers and outlier count per group.

    Rows are first reduced to (group, value, count) with map-side partial
    counts. One shuffle by group then brings each group's distinct values
    together; running counts locate the order statistics, and the fences,
    whiskers and outliers are computed over the same partitions without
    another shuffle. A group's work is bounded by its number of distinct
    values, not its number of rows, so a hot category does not pull its
    lines into one task.
    """
    counts = (df.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
              .dropna().groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")))
    whole = Window.partitionBy("_g")
    running = whole.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    names = ("q1", "median", "q3")
    for name, p in zip(names, QUARTILES):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(pos)
        at_lo = F.min(F.when(F.col("_cum") > lo, F.col("_v"))).over(whole)
        at_hi = F.min(F.when(F.col("_cum") > lo + 1, F.col("_v"))).over(whole)
        ranked = ranked.withColumns({f"_{name}_lo": at_lo, f"_{name}_hi": at_hi, f"_{name}_f": pos - lo})
    for name in names:
        lo, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_f")
        ranked = ranked.withColumn(name, lo + (F.coalesce(F.col(f"_{name}_hi"), lo) - lo) * frac)
    iqr = F.col("q3") - F.col("q1")
    inside = F.col("_v").between(F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr)
    stats = ranked.groupBy("_g").agg(
        F.max("q1").alias("q1"), F.max("median").alias("median"), F.max("q3").alias("q3"),
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(F.lit(0))).alias("n_outliers"),
    )
    return stats.select(
        F.col("_g").alias(group), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("long")).orderBy(group)


def approx_price_distribution_by_category(df: DataFrame, value: str = "selling_price",
                                          group: str = "product_category",
                                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group from mergeable sketches; exact count ``n``.

    Each returned quartile is an observed value whose rank is within
    ``n / accuracy`` of the requested one, in bounded memory per group.
    """
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    agg = (df.select(F.col(group).alias("_g"), F.col(value).alias("_v")).dropna().groupBy("_g")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", probs, accuracy).alias("_q")))
    return agg.select(F.col("_g").alias(group), F.col("n").cast("long"), F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")).orderBy(group)


def equal_width_histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the least to the greatest value.

    Bins are closed on the left, the last also on the right; empty bins are
    kept. Constant input spans value +/- 0.5. No values give no rows. Edges
    are ``lo + i * (hi - lo) / bins`` and a value is placed by scaling, then
    checked against its bin's edges, as NumPy's histogram does.
    """
    values = df.select(F.col(value).cast("double").alias("_v")).dropna()
    stats = values.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).filter(F.col("_lo0").isNotNull())
    same = F.col("_lo0") == F.col("_hi0")
    span = stats.select(F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    span = span.withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    lo, hi, step = F.col("_lo"), F.col("_hi"), F.col("_step")

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * step)

    spine = span.select("_lo", "_hi", "_step", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        F.col("bin").cast("long").alias("bin"), edge(F.col("bin") - 1).alias("bin_start"),
        edge(F.col("bin")).alias("bin_end"))
    # The range enters the per-value pass as one scalar: a struct of the span row.
    scalars = span.select(F.struct("_lo", "_hi", "_step").alias("s")).scalar()
    placed = values.withColumn("_s", scalars).select(
        "_v", F.col("_s._lo").alias("_lo"), F.col("_s._hi").alias("_hi"), F.col("_s._step").alias("_step"))
    guess = F.least(F.greatest(
        F.floor((F.col("_v") - lo) * (F.lit(float(bins)) / (hi - lo))).cast("long"), F.lit(0)), F.lit(bins - 1))
    placed = placed.withColumn("_i", guess)
    index = (F.col("_i")
             - F.when(F.col("_v") < edge(F.col("_i")), 1).otherwise(0)
             + F.when((F.col("_v") >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1), 1).otherwise(0))
    counted = placed.select((index + 1).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return (spine.join(counted, "bin", "left")
            .select("bin", "bin_start", "bin_end", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


def elasticity_histogram(elasticities: DataFrame, bins: int = 20) -> DataFrame:
    """Estimated price elasticities in ``bins`` equal-width bins."""
    return equal_width_histogram(elasticities, "price_elasticity", bins)
