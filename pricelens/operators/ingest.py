"""Invoice-line ingestion: versions, upserts and validation.

A line can arrive several times: exact copies, and corrections that repeat
an ``invoice_id`` with a later ``loaded_at``. The current table keeps one row
per ``invoice_id`` - the latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import config
from pricelens.functions.calendar import add_calendar_columns


def latest_versions(lines: DataFrame, key: str = "invoice_id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, columns unchanged.

    A grouped ``max_by`` keeps this a hash aggregate with map-side reduction;
    rows equal in key and version are copies, so the choice among them is moot.
    """
    cols = lines.columns
    best = lines.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_versions(current: DataFrame, updates: DataFrame, key: str = "invoice_id",
                   version: str = "loaded_at") -> DataFrame:
    """Upsert ``updates`` into ``current``: a newer version replaces an older one.

    Merging batches in any grouping or order gives the same table, since the
    result only depends on the greatest version per key.
    """
    return latest_versions(current.unionByName(updates.select(*current.columns)), key, version)


def _differs(col: str, derived: str) -> Column:
    return ~F.col(col).eqNullSafe(F.col(derived))


def validation_rules(valid_from: str = config.VALID_FROM, valid_to: str = config.VALID_TO) -> dict[str, Column]:
    """Rule name to the condition that makes a line fail it (null counts as passing)."""
    expected_revenue = F.col("quantity") * F.col("selling_price")
    return {
        "null_product_name": F.col("product_name").isNull(),
        "null_specification": F.col("specification").isNull(),
        "null_customer_type": F.col("customer_type").isNull(),
        "null_unit_cost": F.col("unit_cost").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "date_outside_range": (F.col("invoice_date") < F.lit(valid_from).cast("date"))
        | (F.col("invoice_date") > F.lit(valid_to).cast("date")),
        "calendar_mismatch": _differs("year", "_d_year") | _differs("month", "_d_month")
        | _differs("season", "_d_season"),
        "bad_revenue": F.abs(F.col("revenue") - expected_revenue) > F.lit(0.015),
    }


def validate_lines(lines: DataFrame, date_col: str = "invoice_date", **rule_args) -> DataFrame:
    """Add ``reasons`` (sorted names of failed rules) and ``is_valid`` to every line."""
    derived = add_calendar_columns(lines, date_col, prefix="_d_")
    failed = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in validation_rules(**rule_args).items()]
    reasons = F.array_sort(F.filter(F.array(*failed), lambda r: r.isNotNull()))
    checked = derived.withColumn("reasons", reasons).drop("_d_year", "_d_month", "_d_season")
    return checked.withColumn("is_valid", F.size("reasons") == 0)
