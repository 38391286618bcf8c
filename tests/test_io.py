"""Readers and writers: declared schemas, CSV round trips and guarded replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.sources import readers, writers
from tests.builders import line, lines_df


def test_csv_round_trip_keeps_values_and_types(spark):
    rows = [line(invoice_id=i, product_name="Bend 45°", specification=" 32 mm  (M03-0042)", brand=None)
            for i in range(3)]
    df = lines_df(spark, rows)
    folder = tempfile.mkdtemp(prefix="pricelens-io-")
    path = writers.write_transactions(df, os.path.join(folder, "lines.csv"), fmt="csv")
    back = readers.read_invoice_lines(spark, path, fmt="csv")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_keeps_every_text_and_moment(spark):
    # Odd texts, made up for this test.
    texts = ["", None, " edge ", 'quo"te', '"', "a,b", "back\\slash", 'both\\"', "line\nbreak", "cr\r\nlf", "\t", "null", "45° –", "#x"]
    moment = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    df = lines_df(spark, [line(invoice_id=i, product_name=t, season=t, selling_price=0.1 + 0.2, loaded_at=moment)
                          for i, t in enumerate(texts)])
    path = writers.write_table(df, os.path.join(tempfile.mkdtemp(prefix="pricelens-io-"), "lines"), "csv")
    back = readers.read_invoice_lines(spark, path, fmt="csv")
    assert {r.invoice_id: r for r in back.collect()} == {r.invoice_id: r for r in df.collect()}


def test_csv_field_of_the_wrong_type_fails(spark):
    df = lines_df(spark, [line(), line()]).withColumn("quantity", F.lit("many"))
    path = writers.write_table(df, os.path.join(tempfile.mkdtemp(prefix="pricelens-io-"), "lines"), "csv")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        readers.read_invoice_lines(spark, path, fmt="csv").collect()


def test_jobs_read_csv_folders_as_well(spark, data_root):
    from pricelens.plans import demand_jobs, sales_reports

    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="pricelens-io-")
    writers.write_table(readers.read_table(spark, source, "invoice_lines"), f"{folder}/invoice_lines.csv", "csv")
    for job in (sales_reports.data_quality_summary, demand_jobs.eligible_products, sales_reports.dataset_shape):
        assert sorted(job(spark, folder).collect()) == sorted(job(spark, source).collect())


def test_saved_prices_serve_until_the_sales_change(spark, data_root):
    from pricelens.plans import pricing_jobs

    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="pricelens-io-")
    lines = readers.read_table(spark, source, "invoice_lines")
    lines.write.parquet(f"{folder}/invoice_lines.parquet")
    readers.read_table(spark, source, "pricing_rules").write.parquet(f"{folder}/pricing_rules.parquet")
    first = pricing_jobs.current_prices(spark, folder)
    assert pricing_jobs.current_prices(spark, folder).inputFiles() == first.inputFiles()
    lines.write.mode("append").parquet(f"{folder}/invoice_lines.parquet")
    assert pricing_jobs.current_prices(spark, folder).inputFiles() != first.inputFiles()


def test_written_table_is_in_date_order(spark):
    rows = [line(invoice_id=i, invoice_date=d) for i, d in enumerate(["2024-03-01", "2024-01-01", "2024-02-01"])]
    folder = tempfile.mkdtemp(prefix="pricelens-io-")
    written = writers.write_transactions(lines_df(spark, rows).repartition(3), os.path.join(folder, "lines"))
    dates = [r.invoice_date.isoformat() for r in spark.read.parquet(written).collect()]
    assert dates == sorted(dates)


def test_new_versions_replace_for_readers_and_keep_earlier_data(spark):
    folder = tempfile.mkdtemp(prefix="pricelens-io-")
    target = os.path.join(folder, "elasticities")
    first = spark.createDataFrame([("a", "OLS", 1.0, 10, 2, -0.5)],
                                  "product_id string, model string, test_mape double, n_train_weeks bigint, "
                                  "n_test_weeks bigint, price_elasticity double")
    first_path = writers.write_elasticities(first, target)
    second = spark.createDataFrame([("b", "Ridge", 2.0, 10, 2, 0.1)], first.schema)
    writers.write_elasticities(second, target)
    assert [r.product_id for r in readers.read_elasticities(spark, target).collect()] == ["b"]
    assert [r.product_id for r in writers.read_latest(spark, target).collect()] == ["b"]
    assert [r.product_id for r in spark.read.parquet(first_path).collect()] == ["a"]
    assert len(os.listdir(target)) == 2


def test_command_line_finds_jobs_by_name():
    from pricelens.__main__ import find_job
    from pricelens.plans import pricing_jobs

    assert find_job("pricing_recommendations") is pricing_jobs.pricing_recommendations
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_command_line_writes_a_new_table_version(spark, data_root, capsys):
    from pricelens.__main__ import main
    from pricelens.sources.writers import read_latest

    out = os.path.join(tempfile.mkdtemp(prefix="pricelens-cli-"), "shape")
    main(["dataset_shape", os.path.join(data_root, "sf0.001"), "--output", out])
    assert "_version=" in capsys.readouterr().out
    row = read_latest(spark, out).collect()[0]
    assert row["columns"] == 18 and row["rows"] > 0
