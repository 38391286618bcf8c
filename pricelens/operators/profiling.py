"""Data-quality profiles of the sales table, each computed in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import exact_percent


def dataset_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("long"))


def column_profile(df: DataFrame) -> DataFrame:
    """Spark type, non-null count and null count of every column, from one aggregate."""
    counts = [F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    entries = []
    for i, field in enumerate(df.schema.fields):
        entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                F.lit(field.dataType.simpleString()).alias("data_type"),
                                F.col(f"c{i}").alias("non_null")))
    rows = totals.select("_rows", F.explode(F.array(*entries)).alias("e"))
    return rows.select(
        "e.column_name", "e.data_type", F.col("e.non_null").cast("long").alias("non_null"),
        (F.col("_rows") - F.col("e.non_null")).cast("long").alias("null_count"))


def date_range_check(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """One row: earliest and latest date (nulls ignored)."""
    return df.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def _below_cost(df: DataFrame):
    below = F.count_if(F.col("selling_price") < F.col("unit_cost"))
    rows = F.count(F.lit(1))
    return below, rows


def price_below_cost_cases(df: DataFrame) -> DataFrame:
    """Lines sold below unit cost and their percentage of all lines (2 places)."""
    below, rows = _below_cost(df)
    agg = df.agg(below.alias("count"), rows.alias("_rows"))
    return agg.select(F.col("count").cast("long"),
                      exact_percent(F.col("count"), F.col("_rows"), 2).alias("percentage"))


def data_quality_summary(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """One-row sanity report: shape, date range and lines below cost, in one scan."""
    below, rows = _below_cost(df)
    agg = df.agg(rows.alias("n_rows"), F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"),
                 below.alias("below_cost_count"))
    pct = exact_percent(F.col("below_cost_count"), F.col("n_rows"), 2)
    return agg.select(
        F.col("n_rows").cast("long"), F.lit(len(df.columns)).cast("long").alias("n_columns"),
        "min_date", "max_date", F.col("below_cost_count").cast("long"),
        pct.alias("below_cost_pct"))
