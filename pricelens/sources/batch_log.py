"""Append-only batch logs and the current table kept on top of one.

Without a table format that rewrites rows in place, a table that must hold
only the latest version of each key is stored as a log: every upsert appends
its rows tagged with a batch id, and readers take the latest version per key.
Appends never delete or rewrite earlier data, so an interrupted or repeated
batch cannot corrupt the table; repeated rows are dropped on read.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "_batch_id"


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append one batch's rows, tagged with the batch id, to a log table."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType, unique: Sequence[str] | None) -> DataFrame:
    """Rows of a batch log (empty before any batch).

    With ``unique`` given, a replayed batch's repeats are removed by the batch
    id and those columns; ``None`` leaves that to the caller.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType(), True)])
    try:
        rows = spark.read.schema(full).parquet(path)
        rows.limit(0).collect()
    except AnalysisException as exc:
        if not (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise
        rows = spark.createDataFrame([], full)
    return rows if unique is None else rows.dropDuplicates([BATCH_COL, *unique])


class CurrentTable:
    """A table holding the latest version of every key, stored as a batch log.

    ``upsert`` appends the latest version per key of a batch of arrivals;
    ``read`` returns one row per key, the one with the greatest version. An
    older version never replaces a newer one, and merging batches in any
    grouping or order gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 key: str = "invoice_id", version: str = "loaded_at"):
        self.spark, self.path, self.schema, self.key, self.version = spark, path, schema, key, version

    def upsert(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Append the updates of micro-batch ``batch_id``; without one, only versions newer than those the table has.

        Repeating an upsert of a whole table thus adds no rows, while a stream
        need not look at earlier batches.
        """
        from pricelens.operators.ingest import latest_versions

        batch = latest_versions(updates.select(*self.schema.fieldNames()), self.key, self.version)
        if batch_id is None:
            known = self._log().select(F.col(self.key).alias("_known"), F.col(self.version).alias("_since"))
            batch = batch.join(known, (F.col(self.key) == F.col("_known")) & (F.col(self.version) <= F.col("_since")), "left_anti")
        append_batch(batch, self.path, time.time_ns() if batch_id is None else batch_id)

    def _log(self) -> DataFrame:
        return read_log(self.spark, self.path, self.schema, None)

    def read(self) -> DataFrame:
        from pricelens.operators.ingest import latest_versions

        # Repeated versions need no separate removal: the latest-version pick collapses them.
        return latest_versions(self._log().drop(BATCH_COL), self.key, self.version)


class SummedTable:
    """Running totals per key, stored as per-batch partial sums.

    ``add`` appends one batch's partial sums; ``read`` adds the partials up
    per key (a replayed batch's repeats are dropped by batch id and key).
    Sums merge in any order, so totals do not depend on batch sizes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 sums: Sequence[str]):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.sums = list(keys), list(sums)

    def add(self, partials: DataFrame, batch_id: int) -> None:
        append_batch(partials.select(*self.schema.fieldNames()), self.path, batch_id)

    def read(self) -> DataFrame:
        totals = read_log(self.spark, self.path, self.schema, self.keys).groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])
        return totals.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
