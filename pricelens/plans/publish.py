"""Publishing job outputs as tables that later runs replace, and finding them again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.readers import read_table
from pricelens.sources.storage import table_folder
from pricelens.sources.writers import read_latest, write_table


def publish(spark: SparkSession, df: DataFrame, job: str, table: str, data_dir: str,
            order_by: list[str] | None = None, folder: str | None = None, writer=None,
            inputs: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of ``job``'s ``table`` for ``data_dir`` and return it as written.

    Returning the table as read back means callers see exactly what was
    stored, and the upstream plan is not run a second time. With ``inputs``,
    the state of those tables is noted, so that ``published`` can tell whether
    the result is still current.
    """
    path = f"{folder or table_folder(spark, job, data_dir)}/{table}"
    state = input_state(spark, data_dir, inputs) if inputs else None
    if writer is None:
        written = write_table(df, path, order_by=order_by)
    else:
        written = writer(df, path)
    if inputs:
        write_table(spark.range(1).select(F.lit(written).alias("written"), F.lit(state).alias("state")), f"{path}_inputs")
    return spark.read.schema(df.schema).parquet(written)


def published(spark: SparkSession, job: str, table: str, data_dir: str, inputs: Sequence[str]) -> DataFrame | None:
    """``job``'s newest ``table`` for ``data_dir``, or None if there is none or an input has changed since."""
    try:
        note = read_latest(spark, f"{table_folder(spark, job, data_dir)}/{table}_inputs").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    current = note["state"] == input_state(spark, data_dir, inputs)
    return spark.read.parquet(note["written"]) if current else None


def input_state(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Digest of the names, sizes and times of all files of ``tables``; the files are listed, not read."""
    paths = [path for table in tables for path in read_table(spark, data_dir, table).inputFiles()]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return str(files.agg(F.struct(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).cast("string")).first()[0])
