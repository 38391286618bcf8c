"""Reviewing planners' price proposals against the last price charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import product_key
from pricelens.operators.features import create_product_id
from pricelens.operators.pricing import attach_pricing_rules, max_price

#: Differences smaller than this come from floating point only.
TOLERANCE = 1e-9


def last_prices(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """Mean selling price on the last day of sale before each ``day`` of ``asked`` (product_id, product_category, day).

    Sales are first summed up by day, so however many lines or questions a
    product has, one sort over its days answers them all.
    """
    per_pair = lines.groupBy("product_name", "specification", "product_category", F.col("invoice_date").alias("day")).agg(
        F.sum("selling_price").alias("prices"), F.count("selling_price").alias("lines"))
    daily = per_pair.groupBy(product_key(F.col("product_name"), F.col("specification")).alias("product_id"), "product_category", "day").agg(
        F.struct(F.col("day").alias("date"), F.try_divide(F.sum("prices"), F.sum("lines").cast("double")).alias("price")).alias("sale"))
    # On equal days a question sorts before the sale, which it must not see.
    both = daily.unionByName(asked.select("product_id", "product_category", "day").distinct(), allowMissingColumns=True)
    order = Window.partitionBy("product_id", "product_category").orderBy("day", F.col("sale").isNotNull())
    return (both.withColumn("last", F.last("sale", ignorenulls=True).over(order)).where("sale is null")
            .select("product_id", "product_category", "day", F.col("last.date").alias("last_sale_date"), F.col("last.price").alias("last_price")))


def review_proposals(proposals: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Each proposal with the last price before its day (UTC) and whether the category's limits allow it.

    Repeated proposals collapse to one row. What rests on a missing or
    non-positive price, or on a missing elasticity, is null. A category without
    rules fails the job.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / 86_400_000_000).cast("int"))
    unique = proposals.dropDuplicates(["proposal_id"]).transform(create_product_id).withColumn("day", day)
    keys = ["product_id", "product_category", "day"]
    ruled = attach_pricing_rules(unique.join(last_prices(lines, unique), keys, "left"), rules)
    last = F.when(F.col("last_price") > 0, F.col("last_price"))
    proposed = F.when(F.col("proposed_price") > 0, F.col("proposed_price"))
    highest = max_price(last, F.col("max_abs_increase"), F.col("max_pct_increase"))
    unit_change = F.pow(proposed / last, F.col("assumed_elasticity")) - 1
    return ruled.select(
        "proposal_id", "product_id", "proposed_price", "last_sale_date", "last_price", highest.alias("max_price"),
        (proposed / last - 1).alias("price_change_pct"), unit_change.alias("unit_change_pct"),
        (proposed <= highest + TOLERANCE).alias("price_allowed"), (unit_change >= -F.col("max_unit_drop") - TOLERANCE).alias("volume_allowed"))
