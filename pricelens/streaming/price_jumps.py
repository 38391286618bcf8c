"""Alerts on list prices that jump from one arriving line of a product to the next.

The lines of a product are compared in the order in which the sales system
loaded them, whatever batch or file brings them. A line that comes between two
earlier ones also changes what the later of them is compared with, so that one
is judged again; readers take the newest judgement.

Lines are kept in a log by the month of loading. A batch reads only its own
months and their neighbours, which is all that the comparison looks back on:
products without recent lines are forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.text import product_key
from pricelens.streaming.common import (BATCH_COL, append_batch, for_each_batch, micros_before_day, read_log, run_until_caught_up,
                                        utc_month)
from pricelens.streaming.jobs import StreamFolders

JUMP_PERCENT = 8
#: Must not exceed the shortest month, so that the line before is never two months away.
MEMORY_DAYS = 28
ACCEPT_DAYS = 3

_LINE = [T.StructField("invoice_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()), T.StructField("product_id", T.StringType()),
         T.StructField("invoice_date", T.DateType()), T.StructField("mrp", T.DoubleType())]
LINE_SCHEMA = T.StructType([*_LINE, T.StructField("loaded_month", T.DateType())])
JUDGED_SCHEMA = T.StructType([*_LINE, T.StructField("previous_mrp", T.DoubleType())])
_COLUMNS = [field.name for field in _LINE]


def _jumped(price: Column, previous: Column) -> Column:
    """True for a change above the limit, judged on exact decimals."""
    now, then = price.cast("decimal(18,2)"), previous.cast("decimal(18,2)")
    return (then > 0) & (F.abs(now - then) * 100 > then * JUMP_PERCENT)


def judge(lines: DataFrame) -> DataFrame:
    """``previous_mrp`` of lines whose price jumped, null for others; only lines that are ``fresh`` or follow a fresh one.

    Months are compared separately, each with the last line of the month
    before, so a product with very many lines is spread over several tasks.
    """
    line = F.struct("loaded_at", "invoice_id", "mrp", "fresh")
    carried = lines.groupBy("product_id", F.add_months("loaded_month", 1).alias("loaded_month")).agg(F.max(line).alias("line"))
    both = lines.withColumn("carried", F.lit(False)).unionByName(
        carried.select("product_id", "loaded_month", "line.*", F.lit(True).alias("carried")), allowMissingColumns=True)
    order = Window.partitionBy("product_id", "loaded_month").orderBy("loaded_at", "invoice_id")
    before = F.col("before")
    recent = F.unix_micros("loaded_at") - F.unix_micros(before["loaded_at"]) <= MEMORY_DAYS * 86_400_000_000
    jumped = recent & _jumped(F.col("mrp"), before["mrp"])
    judged = both.withColumn("before", F.lag(line).over(order)).where(~F.col("carried") & (F.col("fresh") | before["fresh"]))
    return judged.select(*_COLUMNS, "fresh", F.when(jumped, before["mrp"]).alias("previous_mrp"))


def price_jump_stream(stream: DataFrame, folders: StreamFolders):
    """Compare every arriving line with the one of its product before it and log the jumps.

    Lines without a name or specification and lines loaded three days or more
    after their date are left out; copies count once.
    """
    known = F.col("product_name").isNotNull() & F.col("specification").isNotNull()
    lines = stream.where(known & micros_before_day("loaded_at", F.col("invoice_date"), ACCEPT_DAYS)).select(
        "invoice_id", "loaded_at", product_key(F.col("product_name"), F.col("specification")).alias("product_id"), "invoice_date", "mrp",
        utc_month("loaded_at").alias("loaded_month"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = [row[0] for row in batch.select("loaded_month").distinct().collect()]
        near = F.array(*(F.lit(month) for month in months)) if months else F.array().cast("array<date>")
        # A replayed batch finds its own lines in the log and must not take them for earlier ones.
        earlier = read_log(batch.sparkSession, folders.table("lines"), LINE_SCHEMA, None).where(
            (F.col(BATCH_COL) != batch_id) & F.exists(near, lambda month: F.col("loaded_month").between(F.add_months(month, -1), F.add_months(month, 1))))
        key = ["invoice_id", "loaded_at"]
        fresh = batch.dropDuplicates(key).join(earlier.select(*key), key, "left_anti").select(*LINE_SCHEMA.fieldNames()).persist()
        try:
            judged = judge(fresh.withColumn("fresh", F.lit(True)).unionByName(earlier.drop(BATCH_COL).withColumn("fresh", F.lit(False))))
            append_batch(judged.where("previous_mrp is not null or not fresh").drop("fresh"), folders.table("judged"), batch_id)
            append_batch(fresh.hint("rebalance", "loaded_month"), folders.table("lines"), batch_id, ["loaded_month"])
        finally:
            fresh.unpersist()

    return run_until_caught_up(for_each_batch(lines, handle), folders.checkpoint)


def price_jumps_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All lines whose list price jumped, by their newest judgement."""
    judged = read_log(spark, folders.table("judged"), JUDGED_SCHEMA, None)
    newest = judged.groupBy("invoice_id", "loaded_at").agg(
        F.max_by(F.struct("product_id", "invoice_date", "mrp", "previous_mrp"), BATCH_COL).alias("line"))
    change = F.col("mrp") / F.col("previous_mrp") - 1
    return newest.select("invoice_id", "loaded_at", "line.*").where("previous_mrp is not null").withColumn("price_change_pct", change)
