"""Batch upserts and validation, and the streaming jobs across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricelens.operators.ingest import latest_versions, merge_versions, validate_lines
from pricelens.sources import schemas
from pricelens.streaming import jobs
from pricelens.streaming.common import invoice_line_stream
from tests.builders import line, lines_df


def _arrivals() -> list[dict]:
    """Lines in arrival order with copies, corrections, late lines and a line below cost.

    Made up for the test: the copies, corrections and late arrivals are deliberate.
    """
    base = dt.datetime(2024, 3, 1, 9, 0)
    rows = []
    for i in range(24):
        day = dt.date(2024, 2, 20) + dt.timedelta(days=i // 2)
        rows.append(line(invoice_id=100 + i, invoice_date=day, quantity=1 + i % 4, selling_price=10.0 + i,
                         unit_cost=25.0 if i == 5 else 8.0, product_name="PVC Pipe" if i % 3 else "Ball Valve",
                         loaded_at=base + dt.timedelta(hours=6 * i)))
    rows.append(dict(rows[3]))                                     # an exact copy
    fix = dict(rows[7], quantity=9, loaded_at=base + dt.timedelta(hours=6 * 30))
    fix["revenue"] = fix["quantity"] * fix["selling_price"]
    rows.append(fix)                                               # a later correction
    rows.append(line(invoice_id=900, invoice_date="2024-01-02", loaded_at=base + dt.timedelta(hours=6 * 31)))
    rows.sort(key=lambda r: r["loaded_at"])
    return rows


def _write_files(folder: str, rows: list[dict], n_files: int) -> list[str]:
    schema = pa.schema([
        ("invoice_id", pa.int64()), ("invoice_date", pa.date32()), ("year", pa.int64()), ("month", pa.int64()),
        ("season", pa.string()), ("customer_type", pa.string()), ("brand", pa.string()),
        ("product_name", pa.string()), ("product_category", pa.string()), ("specification", pa.string()),
        ("quantity", pa.int64()), ("mrp", pa.float64()), ("selling_price", pa.float64()),
        ("unit_cost", pa.float64()), ("discount_pct", pa.float64()), ("revenue", pa.float64()),
        ("profit", pa.float64()), ("loaded_at", pa.timestamp("us", tz="UTC")),
    ])
    size = -(-len(rows) // n_files)
    paths = []
    for i in range(n_files):
        chunk = rows[i * size:(i + 1) * size]
        frame = pd.DataFrame(chunk, columns=schemas.INVOICE_LINES.fieldNames())
        frame["loaded_at"] = pd.to_datetime(frame["loaded_at"]).dt.tz_localize("UTC")
        path = os.path.join(folder, f"lines-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arrival_files():
    staging = tempfile.mkdtemp(prefix="pricelens-arrivals-")
    inbox = tempfile.mkdtemp(prefix="pricelens-inbox-")
    rows = _arrivals()
    return rows, _write_files(staging, rows, 4), inbox


def _deliver(paths, inbox):
    for path in paths:
        os.link(path, os.path.join(inbox, os.path.basename(path)))


def test_latest_versions_keep_newest_and_merge_in_any_order(spark):
    rows = _arrivals()
    df = lines_df(spark, rows)
    whole = sorted(latest_versions(df).collect())
    assert len(whole) == len({r["invoice_id"] for r in rows})
    newer = [r for r in whole if r.invoice_id == 107][0]
    assert newer.quantity == 9
    first, second = df.filter("loaded_at >= '2024-03-05'"), df.filter("loaded_at < '2024-03-05'")
    assert sorted(merge_versions(latest_versions(first), second).collect()) == whole


def test_validation_reasons_are_sorted_rule_names(spark):
    # Deliberately broken lines made up for the test.
    rows = [line(), line(product_name=None, quantity=0, revenue=5.0),
            line(invoice_date="2026-01-01", season="Monsoon", unit_cost=None)]
    out = validate_lines(lines_df(spark, rows)).collect()
    assert out[0].is_valid and out[0].reasons == []
    assert out[1].reasons == ["bad_revenue", "non_positive_quantity", "null_product_name"]
    assert out[2].reasons == ["calendar_mismatch", "date_outside_range", "null_unit_cost"]


def test_stream_ingest_survives_restart_without_loss_or_duplicates(spark, arrival_files):
    rows, paths, inbox = arrival_files
    folders = jobs.StreamFolders(tempfile.mkdtemp(prefix="pricelens-ingest-"))
    _deliver(paths[:2], inbox)
    jobs.ingest_invoice_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=1), folders)
    _deliver(paths[2:], inbox)
    jobs.ingest_invoice_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=1), folders)
    jobs.ingest_invoice_stream(invoice_line_stream(spark, inbox), folders)
    expected = sorted(latest_versions(lines_df(spark, rows)).collect())
    assert sorted(jobs.current_invoice_table(spark, folders).collect()) == expected


def _expected_weekly(rows, grace_days=28):
    seen, totals, late = set(), {}, 0
    for r in rows:
        key = (r["invoice_id"], r["loaded_at"])
        if key in seen:
            continue
        seen.add(key)
        day = r["invoice_date"]
        start = day - dt.timedelta(days=(day.weekday() - 1) % 7)
        if r["loaded_at"] >= dt.datetime.combine(start + dt.timedelta(days=7 + grace_days), dt.time()):
            late += 1
            continue
        pid = "__".join(p.lower().replace(" ", "_") for p in (r["product_name"], r["specification"]))
        n, q, rev = totals.get((pid, start), (0, 0, 0.0))
        totals[(pid, start)] = (n + 1, q + r["quantity"], rev + r["revenue"])
    return totals, late


def test_weekly_sales_stream_matches_a_recount(spark, arrival_files):
    rows, paths, inbox = arrival_files
    folders = jobs.StreamFolders(tempfile.mkdtemp(prefix="pricelens-weekly-"))
    _deliver(paths[:1], inbox)
    jobs.weekly_product_sales_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=1), folders)
    _deliver(paths[1:], inbox)
    jobs.weekly_product_sales_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=2), folders)
    totals, late = _expected_weekly(rows)
    out = {(r.product_id, r.week_start_date): (r.n_lines, r.quantity, pytest.approx(r.revenue))
           for r in jobs.weekly_product_sales_table(spark, folders).collect()}
    assert out == {k: (n, q, pytest.approx(v)) for k, (n, q, v) in totals.items()}
    assert jobs.late_lines_table(spark, folders).count() == late == 1


def test_daily_revenue_stream_drops_late_lines(spark, arrival_files):
    rows, paths, inbox = arrival_files
    folders = jobs.StreamFolders(tempfile.mkdtemp(prefix="pricelens-daily-"))
    _deliver(paths, inbox)
    jobs.daily_category_revenue_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=1), folders)
    seen, counted, late = set(), {}, 0
    for r in rows:
        if (r["invoice_id"], r["loaded_at"]) in seen:
            continue
        seen.add((r["invoice_id"], r["loaded_at"]))
        if r["loaded_at"] >= dt.datetime.combine(r["invoice_date"] + dt.timedelta(days=3), dt.time()):
            late += 1
            continue
        key = (r["invoice_date"], r["product_category"])
        n, q, v = counted.get(key, (0, 0, 0.0))
        counted[key] = (n + 1, q + r["quantity"], v + r["revenue"])
    out = {(r.invoice_date, r.product_category): (r.n_lines, r.quantity, pytest.approx(r.revenue))
           for r in jobs.daily_category_revenue_table(spark, folders).collect()}
    assert out == {k: (n, q, pytest.approx(v)) for k, (n, q, v) in counted.items()}
    assert jobs.dropped_late_lines(spark, folders).collect()[0].late_lines == late


def test_below_cost_alerts_fire_once_per_arrival(spark, arrival_files):
    rows, paths, inbox = arrival_files
    folders = jobs.StreamFolders(tempfile.mkdtemp(prefix="pricelens-alerts-"))
    _deliver(paths[:3], inbox)
    jobs.below_cost_alert_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=1), folders)
    _deliver(paths[3:], inbox)
    jobs.below_cost_alert_stream(invoice_line_stream(spark, inbox, max_files_per_trigger=1), folders)
    alerts = jobs.alerts_table(spark, folders).collect()
    expected = {(r["invoice_id"], r["loaded_at"]) for r in rows if r["unit_cost"] and r["selling_price"] < r["unit_cost"]}
    assert {(a.invoice_id, a.loaded_at) for a in alerts} == expected and len(alerts) == len(expected)
    assert all(a.margin < 0 for a in alerts)


def test_current_table_upserts_are_idempotent_and_order_free(spark):
    from pricelens.sources.batch_log import CurrentTable

    rows = _arrivals()
    df = lines_df(spark, rows)
    late, early = df.filter("loaded_at >= '2024-03-05'"), df.filter("loaded_at < '2024-03-05'")
    table = CurrentTable(spark, os.path.join(tempfile.mkdtemp(prefix="pricelens-current-"), "t"), schemas.INVOICE_LINES)
    assert table.read().count() == 0
    table.upsert(late)
    table.upsert(early)
    table.upsert(late)
    assert sorted(table.read().collect()) == sorted(latest_versions(df).collect())


def test_repeated_upserts_store_new_versions_only(spark):
    from pricelens.sources.batch_log import CurrentTable

    df = lines_df(spark, _arrivals())
    first, second = df.filter("loaded_at < '2024-03-04'"), df.filter("loaded_at >= '2024-03-04'")
    path = os.path.join(tempfile.mkdtemp(prefix="pricelens-upsert-"), "t")
    table = CurrentTable(spark, path, schemas.INVOICE_LINES)
    stored = []
    for arrivals in (first, df, first, second, df):
        table.upsert(arrivals)
        stored.append(spark.read.parquet(path).count())
    assert stored[0] < stored[1] == stored[-1]
    assert sorted(table.read().collect()) == sorted(latest_versions(df).collect())


def test_totals_count_a_replayed_batch_once(spark):
    from pyspark.sql import types as T

    from pricelens.sources.batch_log import SummedTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("v", T.DoubleType())])
    table = SummedTable(spark, os.path.join(tempfile.mkdtemp(prefix="pricelens-sums-"), "t"), schema, ["k"], ["n", "v"])
    for rows, batch in (([("a", 1, 1.5), ("b", 2, 2.0)], 0), ([("a", 1, 1.5), ("b", 2, 2.0)], 0), ([("a", 3, 0.5)], 1)):
        table.add(spark.createDataFrame(rows, schema), batch)
    assert sorted(table.read().collect()) == [("a", 4, 2.0), ("b", 2, 2.0)]


def test_a_batch_that_fails_after_writing_is_replayed_without_duplicates(spark, arrival_files):
    """A crash after a batch's rows were appended but before the batch committed."""
    from pricelens.sources.batch_log import CurrentTable
    from pricelens.streaming.common import for_each_batch, run_until_caught_up

    rows, paths, inbox = arrival_files
    _deliver(paths, inbox)
    folders = jobs.StreamFolders(tempfile.mkdtemp(prefix="pricelens-crash-"))
    table = CurrentTable(spark, folders.table("current"), schemas.INVOICE_LINES)
    crashed = []

    def flaky(batch, batch_id):
        table.upsert(batch, batch_id)
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated executor loss after the write")

    stream = invoice_line_stream(spark, inbox, max_files_per_trigger=1)
    with pytest.raises(Exception):
        run_until_caught_up(for_each_batch(stream, flaky), folders.checkpoint)
    stream = invoice_line_stream(spark, inbox, max_files_per_trigger=1)
    run_until_caught_up(for_each_batch(stream, flaky), folders.checkpoint)
    assert crashed == [1]
    assert sorted(table.read().collect()) == sorted(latest_versions(lines_df(spark, rows)).collect())
