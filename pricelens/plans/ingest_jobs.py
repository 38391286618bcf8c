"""Batch ingestion jobs: load, upsert and validate invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.ingest import validate_lines
from pricelens.sources.batch_log import CurrentTable
from pricelens.plans.publish import publish
from pricelens.sources import schemas
from pricelens.sources.readers import read_path, read_table
from pricelens.sources.storage import table_folder
from pricelens.sources.writers import write_table, write_transactions


def ingest_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice lines with the declared schema and write them as the sales table in date order."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return publish(spark, lines, "ingest_invoice_lines", "invoice_lines", data_dir, writer=write_transactions)


INGEST_INVOICE_LINES_SQL = """
SELECT * FROM invoice_lines
"""


def csv_sales_import(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Load the sales lines delivered as CSV files at ``path`` and write them as the sales table of ``data_dir``.

    Every line and value is kept as delivered; a field that does not fit its
    declared type fails the import.
    """
    lines = read_path(spark, path, "invoice_lines", "csv")
    return publish(spark, lines, "csv_sales_import", "invoice_lines", data_dir)


def invoice_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the arriving lines into a current table with one valid version per invoice line.

    Repeating the upsert (a rerun after a failure) leaves the table unchanged.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    table = CurrentTable(spark, f"{table_folder(spark, 'invoice_upsert_merge', data_dir)}/current_invoice_lines",
                         schemas.INVOICE_LINES)
    table.upsert(lines)
    return table.read()


INVOICE_UPSERT_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn FROM invoice_lines)
WHERE rn = 1
"""


def invoice_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line; valid lines go to the clean table, the rest with reasons to quarantine.

    One pass over the lines writes both tables, as the folders
    ``table=clean`` and ``table=quarantine`` of one output (each task writes
    its valid and its invalid lines side by side); ``clean_lines`` and
    ``quarantined_lines`` read them back.
    """
    checked = validate_lines(read_table(spark, data_dir, "invoice_lines"))
    routed = checked.withColumn("table", F.when(F.col("is_valid"), F.lit("clean")).otherwise(F.lit("quarantine")))
    folder = table_folder(spark, "invoice_validation_quarantine", data_dir)
    written = write_table(routed.select(*schemas.INVOICE_LINES.fieldNames(), "reasons", "is_valid", "table"),
                          f"{folder}/validated_lines", partition_by=["table"])
    stored = _validated(spark, written)
    return stored.select("invoice_id", "loaded_at", "is_valid", "reasons")


def _validated(spark: SparkSession, path: str) -> DataFrame:
    columns = [*schemas.INVOICE_LINES.fields, T.StructField("reasons", T.ArrayType(T.StringType())),
               T.StructField("is_valid", T.BooleanType()), T.StructField("table", T.StringType())]
    return spark.read.schema(T.StructType(columns)).parquet(path)


def clean_lines(spark: SparkSession, validated_path: str) -> DataFrame:
    """The valid lines written by ``invoice_validation_quarantine`` (its 18 columns)."""
    return _validated(spark, validated_path).where("table = 'clean'").select(*schemas.INVOICE_LINES.fieldNames())


def quarantined_lines(spark: SparkSession, validated_path: str) -> DataFrame:
    """The invalid lines written by ``invoice_validation_quarantine``, with their failed rules."""
    return _validated(spark, validated_path).where("table = 'quarantine'").select(
        *schemas.INVOICE_LINES.fieldNames(), "reasons")


INVOICE_VALIDATION_QUARANTINE_SQL = """
WITH c AS (
  SELECT invoice_id, loaded_at, list_sort(list_filter([
    CASE WHEN product_name IS NULL THEN 'null_product_name' END,
    CASE WHEN specification IS NULL THEN 'null_specification' END,
    CASE WHEN customer_type IS NULL THEN 'null_customer_type' END,
    CASE WHEN unit_cost IS NULL THEN 'null_unit_cost' END,
    CASE WHEN quantity <= 0 THEN 'non_positive_quantity' END,
    CASE WHEN invoice_date < DATE '2019-01-01' OR invoice_date > DATE '2025-06-30' THEN 'date_outside_range' END,
    CASE WHEN year IS DISTINCT FROM year(invoice_date) OR month IS DISTINCT FROM month(invoice_date)
           OR season IS DISTINCT FROM (CASE WHEN month(invoice_date) IN (2, 3, 4, 5) THEN 'Pre-Monsoon'
                                            WHEN month(invoice_date) IN (6, 7, 8, 9) THEN 'Monsoon'
                                            WHEN month(invoice_date) IN (10, 11) THEN 'Post-Monsoon'
                                            ELSE 'Winter' END) THEN 'calendar_mismatch' END,
    CASE WHEN abs(revenue - quantity * selling_price) > 0.015 THEN 'bad_revenue' END], lambda x: x IS NOT NULL))
    AS reasons
  FROM invoice_lines)
SELECT invoice_id, loaded_at, len(reasons) = 0 AS is_valid, reasons FROM c
"""
