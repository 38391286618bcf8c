"""Stream source, copy removal and batch-log helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens.sources import schemas
from pricelens.sources.batch_log import BATCH_COL, append_batch, read_log

__all__ = ["BATCH_COL", "append_batch", "read_log", "invoice_line_stream", "new_arrivals", "micros_before_day", "utc_month",
           "run_until_caught_up", "for_each_batch", "unreplaced_files"]


def invoice_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as parquet files under ``path`` (a folder, file or glob)."""
    reader = spark.readStream.schema(schemas.INVOICE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


_FILES = "path string, size long, changed timestamp"


@contextmanager
def unreplaced_files(spark: SparkSession, path: str, log: str) -> Iterator[None]:
    """Fail if a file under ``path`` that an earlier run has read was replaced since.

    A stream knows the files it has read by name only and would pass over the
    new lines without a word. Sizes and times of the files found at the start are
    added to the folder ``log`` once the run inside has succeeded. A file that is
    gone is no fault: files that have been read may be moved away.
    """
    files = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("changed"))
    try:
        known = spark.read.schema(_FILES).parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], _FILES)
    replaced = files.alias("now").join(known.alias("then"), "path").where(
        "now.size <> then.size or now.changed <> then.changed").select("path").first()
    if replaced:
        raise ValueError(f"{replaced['path']} was replaced after its lines had been read; add new lines as new files")
    yield
    new = files.join(known, "path", "left_anti").persist()
    if not new.isEmpty():
        new.write.mode("append").parquet(log)
    new.unpersist()


_SEEN = T.StructType([T.StructField("invoice_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
                      T.StructField("loaded_month", T.DateType())])


def utc_month(time: str):
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def new_arrivals(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """Lines of a micro-batch that no other batch had, copies (equal ``invoice_id`` and ``loaded_at``) once.

    The keys of all lines are logged by the month of ``loaded_at``. Copies share
    that month, so a batch is compared only with the months that it holds,
    however late or out of order its lines arrive. Entries of the batch itself are
    ignored: a batch replayed after a failure gives the same lines again. The
    result is cached; the caller releases it.
    """
    spark = batch.sparkSession
    keyed = batch.dropDuplicates(["invoice_id", "loaded_at"]).withColumn("loaded_month", utc_month("loaded_at"))
    months = [r["loaded_month"] for r in batch.select(utc_month("loaded_at").alias("loaded_month")).distinct().collect()]
    seen = read_log(spark, seen_path, _SEEN, None).where(
        F.col("loaded_month").isin(months) & (F.col(BATCH_COL) != batch_id)).select("invoice_id", "loaded_at")
    fresh = keyed.join(seen, ["invoice_id", "loaded_at"], "left_anti").drop("loaded_month").persist()
    keys = fresh.select("invoice_id", "loaded_at", utc_month("loaded_at").alias("loaded_month"))
    append_batch(keys.hint("rebalance", "loaded_month"), seen_path, batch_id, ["loaded_month"])  # few files for each month
    return fresh


def micros_before_day(ts: str, date_expr, days: int):
    """True when timestamp ``ts`` is before 00:00 UTC of ``date_expr + days`` (time-zone free)."""
    deadline = (F.unix_date(date_expr).cast("long") + F.lit(days)) * F.lit(86_400_000_000)
    return F.unix_micros(F.col(ts)) < deadline


def run_until_caught_up(stream_writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None]):
    """A writer that hands every micro-batch and its id to ``handler``."""
    return stream.writeStream.foreachBatch(handler)
