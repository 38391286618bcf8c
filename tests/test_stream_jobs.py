"""The streaming jobs over the whole odd table (copies, corrections, late lines) against pandas."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelens.plans import stream_jobs
from pricelens.plans.ingest_jobs import INVOICE_UPSERT_MERGE_SQL
from tests.compare import assert_same_rows
from tests.conftest import duck_connection


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def lines(odd):
    frame = pd.read_parquet(os.path.join(odd, "invoice_lines.parquet"))
    for col in frame.select_dtypes("category").columns:
        frame[col] = frame[col].astype(object).where(frame[col].notna(), None)
    frame["loaded_at"] = frame["loaded_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    frame["invoice_date"] = pd.to_datetime(frame["invoice_date"])
    return frame.drop_duplicates(["invoice_id", "loaded_at"])


def _slug(text) -> str:
    return re.sub(r"[^a-z0-9]+", "_", ("nan" if text is None else str(text)).lower()).strip("_")


def test_stream_ingest_equals_the_batch_upsert(spark, odd):
    got = stream_jobs.invoice_stream_ingest(spark, odd).toPandas()
    want = duck_connection(odd).execute(INVOICE_UPSERT_MERGE_SQL).fetchdf()
    assert_same_rows(got, want)


def test_weekly_stream_matches_pandas(spark, odd, lines):
    got = stream_jobs.streaming_weekly_product_sales(spark, odd).toPandas()
    f = lines.copy()
    f["week_start_date"] = f.invoice_date - pd.to_timedelta((f.invoice_date.dt.weekday - 1) % 7, unit="D")
    f = f[f.loaded_at < f.week_start_date + pd.Timedelta(days=35)]
    f["product_id"] = [f"{_slug(a)}__{_slug(b)}" for a, b in zip(f.product_name, f.specification)]
    want = f.groupby(["product_id", "week_start_date"]).agg(
        n_lines=("invoice_id", "size"), quantity=("quantity", "sum"), revenue=("revenue", "sum")).reset_index()
    got["week_start_date"] = pd.to_datetime(got["week_start_date"])
    merged = want.merge(got, on=["product_id", "week_start_date"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.n_lines_x == merged.n_lines_y).all() and (merged.quantity_x == merged.quantity_y).all()
    assert np.allclose(merged.revenue_x, merged.revenue_y)


def test_daily_stream_matches_pandas(spark, odd, lines):
    got = stream_jobs.streaming_daily_category_revenue(spark, odd).toPandas()
    f = lines[lines.loaded_at < lines.invoice_date + pd.Timedelta(days=3)]
    want = f.groupby(["invoice_date", "product_category"]).agg(
        n_lines=("invoice_id", "size"), quantity=("quantity", "sum"), revenue=("revenue", "sum")).reset_index()
    got["invoice_date"] = pd.to_datetime(got["invoice_date"])
    merged = want.merge(got, on=["invoice_date", "product_category"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.n_lines_x == merged.n_lines_y).all()
    assert np.allclose(merged.revenue_x, merged.revenue_y)


def test_alerts_stream_matches_pandas(spark, odd, lines):
    got = stream_jobs.streaming_below_cost_alerts(spark, odd).toPandas()
    want = lines[lines.selling_price < lines.unit_cost]
    assert len(got) == len(want)
    assert set(zip(got.invoice_id, pd.to_datetime(got.loaded_at))) == set(zip(want.invoice_id, want.loaded_at))
    assert (got.margin < 0).all()


def test_stream_jobs_read_a_table_stored_as_a_folder_of_files(spark, odd):
    import tempfile

    folder = tempfile.mkdtemp(prefix="pricelens-folder-table-")
    lines = spark.read.parquet(os.path.join(odd, "invoice_lines.parquet"))
    lines.repartition(4).write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    got = stream_jobs.invoice_stream_ingest(spark, folder).toPandas()
    want = duck_connection(odd).execute(INVOICE_UPSERT_MERGE_SQL).fetchdf()
    assert_same_rows(got, want)


@pytest.mark.parametrize("order", ["forward", "reverse", "shuffled"])
def test_streams_do_not_depend_on_arrival_order_or_batches(spark, odd, lines, order, tmp_path):
    """Every line counts once, as late or not, when files arrive one per batch in any order."""
    from pricelens.streaming import jobs
    from pricelens.streaming.common import invoice_line_stream

    table = spark.read.parquet(os.path.join(odd, "invoice_lines.parquet"))
    place = F.xxhash64("invoice_id", "quantity") if order == "shuffled" else F.col("loaded_at")
    table = table.withColumn("part", F.ntile(4).over(Window.orderBy(place)) - 1).cache()
    for number in range(4):
        path = tmp_path / "inbox" / f"{number}"
        part = table.where(F.col("part") == (3 - number if order == "reverse" else number))
        part.drop("part").coalesce(1).write.parquet(str(path))
        for file in path.glob("*.parquet"):
            os.utime(file, (1_700_000_000 + number, 1_700_000_000 + number))
    stream = lambda: invoice_line_stream(spark, str(tmp_path / "inbox" / "*"), max_files_per_trigger=1)
    weekly, daily, alerts = (jobs.StreamFolders(str(tmp_path / name)) for name in ("weekly", "daily", "alerts"))
    jobs.weekly_product_sales_stream(stream(), weekly)
    jobs.daily_category_revenue_stream(stream(), daily)
    jobs.below_cost_alert_stream(stream(), alerts)

    counted = jobs.weekly_product_sales_table(spark, weekly).toPandas().n_lines.sum()
    week = lines.invoice_date - pd.to_timedelta((lines.invoice_date.dt.weekday - 1) % 7, unit="D")
    assert counted == (lines.loaded_at < week + pd.Timedelta(days=35)).sum()
    assert counted + jobs.late_lines_table(spark, weekly).count() == len(lines)
    counted = jobs.daily_category_revenue_table(spark, daily).toPandas().n_lines.sum()
    assert counted == (lines.loaded_at < lines.invoice_date + pd.Timedelta(days=3)).sum()
    assert counted + jobs.dropped_late_lines(spark, daily).first()[0] == len(lines)
    assert jobs.alerts_table(spark, alerts).count() == (lines.selling_price < lines.unit_cost).sum()


def test_a_replaced_file_fails_and_a_new_one_is_read(spark, odd, tmp_path):
    lines = pd.read_parquet(os.path.join(odd, "invoice_lines.parquet")).drop_duplicates("invoice_id")
    table = tmp_path / "invoice_lines.parquet"
    table.mkdir()
    lines[:50].to_parquet(table / "a.parquet")
    assert stream_jobs.invoice_stream_ingest(spark, str(tmp_path)).count() == 50
    lines[50:80].to_parquet(table / "b.parquet")
    assert stream_jobs.invoice_stream_ingest(spark, str(tmp_path)).count() == 80
    assert stream_jobs.invoice_stream_ingest(spark, str(tmp_path)).count() == 80
    lines[80:200].to_parquet(table / "a.parquet")
    with pytest.raises(ValueError, match="a.parquet was replaced"):
        stream_jobs.invoice_stream_ingest(spark, str(tmp_path))
