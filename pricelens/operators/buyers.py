"""Distinct buyers in any range of days, from one small sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2^12 places: the relative standard error is about 1.6 percent, and small counts are nearly exact.
SKETCH_BITS = 12


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Per day with orders: ``n_orders`` and ``buyers``, a sketch of that day's distinct customers that can be merged."""
    known = orders.where("o_custkey is not null and o_orderdate is not null")
    return known.groupBy(F.to_date("o_orderdate").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.hll_sketch_agg("o_custkey", SKETCH_BITS).alias("buyers"))


def buyers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row with the number of distinct ``buyers`` from day ``first`` to day ``last``, from saved ``daily_buyers``."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers"))


def active_buyers(summaries: DataFrame, ranges: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Distinct buyers in the days up to and including each day, for every length in ``ranges``.

    The summaries have one row per day, so one task can hold them however many
    orders there are.
    """
    by_day = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("day"))
    counted = [F.hll_sketch_estimate(F.hll_union_agg("buyers").over(by_day.rangeBetween(1 - days, 0))).alias(f"buyers_{days}d") for days in ranges]
    return summaries.select("day", "n_orders", *counted)
