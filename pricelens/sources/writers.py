"""Writers for the job outputs.

Each write adds a new version of a table: a fresh ``_version=<n>`` folder
below the table path, with ``n`` growing over time. Readers take the latest
version, so the table is replaced from their point of view, while nothing
already stored is deleted or rewritten - a failed or repeated write can never
damage an earlier table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "_version"

#: CSV as sales systems deliver it: quotes are doubled, null is an empty field, empty text a quoted empty field.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: An empty field is read as this text first, and that as null, so quoted empty fields stay texts.
_CSV_NULL = "\u0001null\u0001"
CSV_READ = CSV_FORMAT | {"nullValue": _CSV_NULL, "emptyValue": "", "multiLine": True, "mode": "FAILFAST",
                         "enforceSchema": False, "dateFormat": "yyyy-MM-dd"}
CSV_WRITE = CSV_FORMAT | {"nullValue": "", "emptyValue": '""', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _new_version() -> int:
    return time.time_ns()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", order_by: list | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns the version folder.

    ``order_by`` (names or columns) sorts the output globally (range
    partitioning plus a local sort), so files and rows follow that order.
    """
    target = f"{path.rstrip('/')}/{VERSION_COL}={_new_version()}"
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def latest_version(df: DataFrame) -> DataFrame:
    """Rows of the newest version of a versioned table (a plain table is returned as is).

    The newest version is a scalar subquery on the partition column, so only
    its folder is read.
    """
    if VERSION_COL not in df.columns:
        return df
    newest = df.agg(F.max(VERSION_COL)).scalar()
    return df.filter(F.col(VERSION_COL) == newest).drop(VERSION_COL)


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest version of the table at ``path``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return latest_version(reader.load(path))


def write_transactions(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write invoice lines in date order.

    The id, arrival time and finally a seeded random number break ties
    within a date, so the range partitioner can split a very busy day - even
    one made of many copies of the same line - across several tasks.
    """
    order = [F.col("invoice_date"), F.col("invoice_id"), F.col("loaded_at"), F.rand(17)]
    return write_table(df, path, fmt, order_by=order)


def write_elasticities(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the elasticity table."""
    return write_table(df, path, fmt)


def write_optimized(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the optimiser output table."""
    return write_table(df, path, fmt)


def write_recommendations(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a new version of the final recommendation report."""
    return write_table(df, path, fmt)
