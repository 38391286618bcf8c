"""Streaming jobs: current-table ingestion, running sales aggregates and alerts.

Aggregates are kept as per-batch partial sums (a batch log) rather than in
streaming state, and copies are recognised by a log of the lines seen. Lateness is judged per line
from its own dates, which makes results independent of batch sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.calendar import week_start
from pricelens.functions.text import product_key
from pricelens.sources import schemas
from pricelens.sources.batch_log import CurrentTable, SummedTable
from pricelens.streaming.common import (
    append_batch, for_each_batch, micros_before_day, new_arrivals, read_log, run_until_caught_up,
)


@dataclass(frozen=True)
class StreamFolders:
    """Output and progress folders of one streaming job."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"


# ---------------------------------------------------------------- ingestion

def current_table(spark: SparkSession, folders: StreamFolders) -> CurrentTable:
    """The current sales table a stream ingests into."""
    return CurrentTable(spark, folders.table("current"), schemas.INVOICE_LINES)


def ingest_invoice_stream(stream: DataFrame, folders: StreamFolders):
    """Upsert each micro-batch into the current sales table.

    No streaming state is needed: each batch keeps its latest version per
    invoice id (copies collapse map-side), and reading the table keeps the
    latest version over all batches, so copies arriving in different batches
    and batches replayed after a failure never add a row, however late or
    out of order lines arrive.
    """
    table = current_table(stream.sparkSession, folders)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return run_until_caught_up(for_each_batch(stream, upsert), folders.checkpoint)


def current_invoice_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """One row per ``invoice_id``: the version with the greatest ``loaded_at`` so far."""
    return current_table(spark, folders).read()


# --------------------------------------------------------------- aggregates

WEEKLY_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("week_start_date", T.DateType()),
    T.StructField("n_lines", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("invoice_date", T.DateType()), T.StructField("product_category", T.StringType()),
    T.StructField("n_lines", T.LongType()), T.StructField("quantity", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])

LATE_COUNT_SCHEMA = T.StructType([T.StructField("late_lines", T.LongType())])


def _with_new_lines(handle, folders: StreamFolders):
    """Hand each batch's new lines to ``handle`` and free them afterwards, also when it fails."""
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = new_arrivals(batch, folders.table("seen"), batch_id)
        try:
            handle(lines, batch_id)
        finally:
            lines.unpersist()

    return run


def _partials(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"),
                                   F.sum("revenue").alias("revenue"))


def weekly_product_sales_stream(stream: DataFrame, folders: StreamFolders, grace_days: int = 28):
    """Weekly sales per product, accepting lines up to ``grace_days`` after their week ends.

    A line counts when it arrives before 00:00 UTC of week start + 7 + grace
    days; later lines go whole to the ``late_lines`` side table.
    """
    keyed = stream.withColumns({
        "product_id": product_key(F.col("product_name"), F.col("specification")),
        "week_start_date": week_start(F.col("invoice_date")),
    }).withColumn("_counted", micros_before_day("loaded_at", F.col("week_start_date"), 7 + grace_days))

    totals = weekly_totals(stream.sparkSession, folders)

    def handle(lines: DataFrame, batch_id: int) -> None:
        append_batch(lines.filter(~F.col("_counted")).select(*schemas.INVOICE_LINES.fieldNames()),
                     folders.table("late_lines"), batch_id)
        totals.add(_partials(lines.filter("_counted"), ["product_id", "week_start_date"]), batch_id)

    return run_until_caught_up(for_each_batch(keyed, _with_new_lines(handle, folders)), folders.checkpoint)


def weekly_totals(spark: SparkSession, folders: StreamFolders) -> SummedTable:
    """Weekly sales per product kept as summed per-batch partials."""
    return SummedTable(spark, folders.table("partials"), WEEKLY_SCHEMA, ["product_id", "week_start_date"],
                       ["n_lines", "quantity", "revenue"])


def weekly_product_sales_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current weekly sales per (product_id, week_start_date)."""
    return weekly_totals(spark, folders).read()


def late_lines_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Lines that arrived too late to count."""
    return read_log(spark, folders.table("late_lines"), schemas.INVOICE_LINES,
                    ["invoice_id", "loaded_at"]).drop("_batch_id")


def daily_category_revenue_stream(stream: DataFrame, folders: StreamFolders, accept_days: int = 3):
    """Daily revenue per category, counting lines that arrive within ``accept_days``.

    A line counts when it arrives before 00:00 UTC of its date + ``accept_days``;
    the number of dropped late lines is kept per batch.
    """
    flagged = stream.withColumn(
        "_counted", micros_before_day("loaded_at", F.col("invoice_date"), accept_days))

    totals, late = daily_totals(stream.sparkSession, folders), late_counts(stream.sparkSession, folders)

    def handle(lines: DataFrame, batch_id: int) -> None:
        totals.add(_partials(lines.filter("_counted"), ["invoice_date", "product_category"]), batch_id)
        late.add(lines.agg(F.count_if(~F.col("_counted")).alias("late_lines")), batch_id)

    return run_until_caught_up(for_each_batch(flagged, _with_new_lines(handle, folders)), folders.checkpoint)


def daily_totals(spark: SparkSession, folders: StreamFolders) -> SummedTable:
    """Daily revenue per category kept as summed per-batch partials."""
    return SummedTable(spark, folders.table("partials"), DAILY_SCHEMA, ["invoice_date", "product_category"],
                       ["n_lines", "quantity", "revenue"])


def late_counts(spark: SparkSession, folders: StreamFolders) -> SummedTable:
    """Number of lines dropped as late, summed over batches."""
    return SummedTable(spark, folders.table("late_counts"), LATE_COUNT_SCHEMA, [], ["late_lines"])


def daily_category_revenue_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current daily revenue per (invoice_date, product_category)."""
    return daily_totals(spark, folders).read()


def dropped_late_lines(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Total number of lines dropped as late so far (one row)."""
    total = late_counts(spark, folders).read()
    return total.agg(F.coalesce(F.sum("late_lines"), F.lit(0)).cast("long").alias("late_lines"))


# ------------------------------------------------------------------- alerts

ALERT_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("invoice_date", T.DateType()), T.StructField("product_id", T.StringType()),
    T.StructField("selling_price", T.DoubleType()), T.StructField("unit_cost", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
])


def below_cost_alerts(lines: DataFrame) -> DataFrame:
    """Alert rows for lines sold below unit cost (a null cost never alerts)."""
    flagged = lines.filter(F.col("selling_price") < F.col("unit_cost"))
    return flagged.select(
        "invoice_id", "loaded_at", "invoice_date",
        product_key(F.col("product_name"), F.col("specification")).alias("product_id"),
        "selling_price", "unit_cost", (F.col("selling_price") - F.col("unit_cost")).alias("margin"))


def below_cost_alert_stream(stream: DataFrame, folders: StreamFolders):
    """Append an alert for every arriving line sold below cost to the alert log.

    Copies have equal prices and costs, so only lines that alert are compared with earlier ones.
    """
    def handle(alerts: DataFrame, batch_id: int) -> None:
        append_batch(alerts, folders.table("alerts"), batch_id)

    return run_until_caught_up(for_each_batch(below_cost_alerts(stream), _with_new_lines(handle, folders)), folders.checkpoint)


def alerts_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Alerts written so far; those of a replayed batch count once."""
    return read_log(spark, folders.table("alerts"), ALERT_SCHEMA, ["invoice_id", "loaded_at"]).drop("_batch_id")
