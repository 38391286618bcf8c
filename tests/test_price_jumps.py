"""Price-jump alerts do not depend on how lines are spread over files, batches and runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricelens.plans import stream_jobs
from pricelens.sources.readers import read_table
from pricelens.streaming import price_jumps
from pricelens.streaming.common import invoice_line_stream
from pricelens.streaming.jobs import StreamFolders
from tests.compare import assert_same_rows
from tests.conftest import duck_connection


@pytest.mark.parametrize("deal", ["loaded_at", "invoice_id", "rand(3)"])
def test_any_spread_over_files_and_runs_gives_the_same_alerts(spark, data_root, tmp_path, deal):
    data_dir = os.path.join(data_root, "odd")
    lines = read_table(spark, data_dir, "invoice_lines")
    folders = StreamFolders(str(tmp_path / "job"))
    parts = lines.orderBy(F.expr(deal)).repartitionByRange(6, F.expr(deal)).withColumn("part", F.spark_partition_id())
    parts.write.partitionBy("part").parquet(str(tmp_path / "parts"))
    for part in range(6):
        spark.read.schema(lines.schema).parquet(str(tmp_path / "parts" / f"part={part}")).coalesce(1).write.mode("append").parquet(str(tmp_path / "arrived"))
        if part in (1, 4, 5):  # the job stops and starts again
            price_jumps.price_jump_stream(invoice_line_stream(spark, str(tmp_path / "arrived"), 1), folders)
    found = price_jumps.price_jumps_table(spark, folders).toPandas()
    assert len(found)
    assert_same_rows(found, duck_connection(data_dir).execute(stream_jobs.STREAMING_PRICE_JUMP_ALERTS_SQL).fetchdf())
