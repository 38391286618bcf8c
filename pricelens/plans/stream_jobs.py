"""Streaming jobs run over the invoice lines of a data folder until caught up.

Output and progress of a job have a fixed folder per data folder, so the next
run resumes where the last one stopped. New lines must come as new files: a run
fails if a file that was read before has been replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.readers import table_path
from pricelens.sources.storage import table_folder
from pricelens.streaming import jobs, price_jumps
from pricelens.streaming.common import invoice_line_stream, unreplaced_files


@contextmanager
def _lines(spark: SparkSession, data_dir: str, folders: jobs.StreamFolders) -> Iterator[DataFrame]:
    path = table_path(data_dir, "invoice_lines")
    with unreplaced_files(spark, path, folders.table("files_read")):
        # A pattern accepts both a single file and a folder of part files; this one matches the table alone.
        yield invoice_line_stream(spark, path.removesuffix("t") + "[t]")


def invoice_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the line stream into the current sales table (one row per invoice line)."""
    folders = jobs.StreamFolders(table_folder(spark, "invoice_stream_ingest", data_dir))
    with _lines(spark, data_dir, folders) as lines:
        jobs.ingest_invoice_stream(lines, folders)
    return jobs.current_invoice_table(spark, folders)


def streaming_weekly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales per product from the line stream, accepting lines up to 28 days late."""
    folders = jobs.StreamFolders(table_folder(spark, "streaming_weekly_product_sales", data_dir))
    with _lines(spark, data_dir, folders) as lines:
        jobs.weekly_product_sales_stream(lines, folders, grace_days=28)
    return jobs.weekly_product_sales_table(spark, folders)


def streaming_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per category from the line stream, accepting lines within three days."""
    folders = jobs.StreamFolders(table_folder(spark, "streaming_daily_category_revenue", data_dir))
    with _lines(spark, data_dir, folders) as lines:
        jobs.daily_category_revenue_stream(lines, folders, accept_days=3)
    return jobs.daily_category_revenue_table(spark, folders)


def streaming_below_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every arriving line sold below its unit cost."""
    folders = jobs.StreamFolders(table_folder(spark, "streaming_below_cost_alerts", data_dir))
    with _lines(spark, data_dir, folders) as lines:
        jobs.below_cost_alert_stream(lines, folders)
    return jobs.alerts_table(spark, folders)


def streaming_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every arriving line whose list price jumps by more than eight percent from its product's line before."""
    folders = jobs.StreamFolders(table_folder(spark, "streaming_price_jump_alerts", data_dir))
    with _lines(spark, data_dir, folders) as lines:
        price_jumps.price_jump_stream(lines, folders)
    return price_jumps.price_jumps_table(spark, folders)


_SLUG_ID = ("trim(regexp_replace(lower(coalesce(product_name, 'nan')), '[^a-z0-9]+', '_', 'g'), '_') || '__' || "
            "trim(regexp_replace(lower(coalesce(specification, 'nan')), '[^a-z0-9]+', '_', 'g'), '_')")

_ARRIVED_ONCE = "SELECT DISTINCT ON (invoice_id, loaded_at) * FROM invoice_lines"

STREAMING_BELOW_COST_ALERTS_SQL = f"""
SELECT invoice_id, loaded_at, invoice_date, {_SLUG_ID} AS product_id, selling_price, unit_cost,
       selling_price - unit_cost AS margin
FROM ({_ARRIVED_ONCE}) WHERE selling_price < unit_cost
"""

STREAMING_DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT invoice_date, product_category, count(*)::BIGINT AS n_lines, sum(quantity)::BIGINT AS quantity,
       sum(revenue) AS revenue
FROM ({_ARRIVED_ONCE})
WHERE loaded_at < CAST(invoice_date + INTERVAL 3 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY invoice_date, product_category
"""

STREAMING_WEEKLY_PRODUCT_SALES_SQL = f"""
WITH w AS (SELECT *, {_SLUG_ID} AS product_id,
                  invoice_date - CAST(((dayofweek(invoice_date) - 2 + 7) % 7) AS INTEGER) AS week_start_date
           FROM ({_ARRIVED_ONCE}))
SELECT product_id, week_start_date, count(*)::BIGINT AS n_lines, sum(quantity)::BIGINT AS quantity,
       sum(revenue) AS revenue
FROM w WHERE loaded_at < CAST(week_start_date + INTERVAL 35 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY product_id, week_start_date
"""

STREAMING_PRICE_JUMP_ALERTS_SQL = f"""
WITH l AS (SELECT *, {_SLUG_ID} AS product_id FROM ({_ARRIVED_ONCE})
           WHERE product_name IS NOT NULL AND specification IS NOT NULL
             AND loaded_at < CAST(invoice_date + INTERVAL 3 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'),
p AS (SELECT *, lag(mrp) OVER w AS previous_mrp, lag(loaded_at) OVER w AS previous_at
      FROM l WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at, invoice_id))
SELECT invoice_id, loaded_at, product_id, invoice_date, mrp, previous_mrp, mrp / previous_mrp - 1 AS price_change_pct
FROM p WHERE previous_at >= loaded_at - INTERVAL 28 DAY AND previous_mrp > 0
         AND abs(mrp::DECIMAL(18,2) - previous_mrp::DECIMAL(18,2)) * 100 > previous_mrp::DECIMAL(18,2) * 8
"""
