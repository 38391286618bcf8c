"""Readers that load tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pricelens.sources import schemas
from pricelens.sources.writers import CSV_READ, latest_version


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Without ``fmt`` the table is ``<name>.parquet`` or, where that does not
    exist, the CSV file or folder ``<name>.csv``.
    """
    if fmt:
        return read_path(spark, table_path(data_dir, name, fmt), name, fmt)
    try:
        return read_path(spark, table_path(data_dir, name), name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_path(spark, table_path(data_dir, name, "csv"), name, "csv")


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table at ``path`` with the declared schema of table ``name``.

    A table written by this library in versions yields its newest version.
    CSV files have a header line; texts may hold line breaks, so each file is
    read by one task. A field that does not fit its type fails the job.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return latest_version(reader.format(fmt).load(path))


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Invoice lines with the 18 declared columns; ``invoice_date`` as a date."""
    return read_path(spark, path, "invoice_lines", fmt)


def read_elasticities(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The chosen demand model and elasticity per product."""
    return read_path(spark, path, "elasticities", fmt)


def read_optimized(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Optimiser output: base and recommended price, units and revenue per product."""
    return read_path(spark, path, "optimized", fmt)
