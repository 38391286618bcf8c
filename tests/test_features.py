"""Product keys, week calendar, controls, the weekly roll-up, lags and splits."""

from __future__ import annotations

import datetime as dt
import math

from pricelens.operators import features
from tests.builders import line, lines_df


def test_product_key_normalises_spelling(spark):
    rows = [line(product_name=n, specification=s) for n, s in [
        ("PVC Pipe", "1 inch – Heavy Duty"), ("Elbow 90°", None), ("Bend 45°", "x"),
        ("uPVC Pressure Pipe", "25 mm"), (" uPVC  Pressure Pipe", "25 mm"), ("UPVC Pressure Pipe ", "25 mm"),
    ]]
    keys = [r.product_id for r in features.create_product_id(lines_df(spark, rows)).collect()]
    assert keys[0] == "pvc_pipe__1_inch_heavy_duty"
    assert keys[1] == "elbow_90__nan"
    assert keys[2] == "bend_45__x"
    assert keys[3] == keys[4] == keys[5] == "upvc_pressure_pipe__25_mm"


def test_product_key_map_counts_variants(spark):
    rows = [line(product_name="uPVC Pressure Pipe", specification="25 mm")] * 2 + [
        line(product_name="UPVC Pressure Pipe ", specification="25 mm"), line(product_name=None, specification=None)]
    out = {(r.product_name, r.specification): r for r in features.product_key_map(lines_df(spark, rows)).collect()}
    assert out[("uPVC Pressure Pipe", "25 mm")].n_lines == 2
    assert out[("uPVC Pressure Pipe", "25 mm")].n_variants == 2
    assert out[(None, None)].product_id == "nan__nan"


def test_weeks_start_on_tuesday_and_count_from_first_week(spark):
    rows = [line(invoice_date=d) for d in ("2024-01-01", "2024-01-02", "2024-01-08")]
    out = features.add_week_id(lines_df(spark, rows)).orderBy("invoice_date").collect()
    assert [r.week_start_date for r in out] == [dt.date(2023, 12, 26), dt.date(2024, 1, 2), dt.date(2024, 1, 2)]
    assert [r.week_id for r in out] == [1, 2, 2]


def test_covid_flag_bounds_inclusive(spark):
    rows = [line(invoice_date=d) for d in ("2020-02-29", "2020-03-01", "2021-09-30", "2021-10-01")]
    out = features.add_covid_flag(lines_df(spark, rows)).orderBy("invoice_date").collect()
    assert [r.covid_flag for r in out] == [0, 1, 1, 0]


def test_weekly_aggregation_means_over_lines(spark):
    rows = [line(quantity=1, selling_price=10.0), line(quantity=9, selling_price=20.0)]
    panel = (features.create_product_id(lines_df(spark, rows)).transform(features.add_week_id)
             .transform(features.add_seasonality).transform(features.add_covid_flag)
             .transform(features.add_drought_flag))
    out = features.weekly_aggregation(panel).collect()
    assert len(out) == 1
    assert out[0].quantity == 10 and out[0].revenue == 190.0 and out[0].avg_price == 15.0


def _weekly_rows(weeks, start="2019-01-01", product="PVC Pipe", price_of=lambda w: 10.0 + w % 7):
    first = dt.date.fromisoformat(start)
    return [line(product_name=product, invoice_date=first + dt.timedelta(days=7 * (w - 1)),
                 selling_price=price_of(w), quantity=5 + w % 3) for w in weeks]


def test_lags_count_kept_rows_not_weeks(spark):
    panel = features.weekly_demand_panel(lines_df(spark, _weekly_rows([1, 2, 5])))
    out = panel.collect()
    assert len(out) == 1 and out[0].week_id == 5
    assert math.isclose(out[0].log_p_lag1, math.log(12.0)) and math.isclose(out[0].log_p_lag2, math.log(11.0))


def test_panel_drops_non_positive_weeks_before_lags(spark):
    rows = _weekly_rows([1, 2, 3, 4]) + [line(invoice_date="2019-01-15", quantity=-20, selling_price=13.0)]
    out = features.weekly_demand_panel(lines_df(spark, rows)).orderBy("week_id").collect()
    # week 3 nets to a negative quantity and is removed; lags then skip it.
    assert [r.week_id for r in out] == [4]


def test_split_subtracts_row_count_from_last_week(spark):
    panel = spark.createDataFrame([("p", w) for w in range(3, 340)], "product_id string, week_id bigint")
    row = features.train_test_split(panel).collect()[0]
    assert (row.n_rows, row.split_week_id, row.n_train, row.n_test) == (337, 272, 270, 67)
    gappy = spark.createDataFrame([("p", w) for w in [*range(1, 30), 100]], "product_id string, week_id bigint")
    row = features.train_test_split(gappy).collect()[0]
    assert (row.split_week_id, row.n_train, row.n_test) == (94, 29, 1)


def test_eligibility_needs_thirty_panel_rows(spark):
    rows = _weekly_rows(range(1, 32), product="A") + _weekly_rows(range(1, 33), product="B")
    panel = features.weekly_demand_panel(lines_df(spark, rows))
    out = {r.product_id.split("__")[0]: (r.n_rows, r.eligible) for r in features.eligible_products(panel).collect()}
    assert out == {"a": (29, False), "b": (30, True)}


def test_last_n_weeks_are_global_observed_weeks(spark):
    first = dt.date(2024, 1, 2)
    rows = [line(invoice_date=first + dt.timedelta(days=7 * (w - 1)), invoice_id=w) for w in (1, 2, 7, 9)]
    kept = features.last_n_weeks(lines_df(spark, rows), 3)
    assert sorted(r.invoice_id for r in kept.collect()) == [2, 7, 9]


def test_panel_does_not_depend_on_partitioning(spark):
    rows = _weekly_rows(range(1, 40), product="A") + _weekly_rows(range(5, 45), product="B")
    df = lines_df(spark, rows)
    one = sorted(features.weekly_demand_panel(df.coalesce(1), partitions=1).collect())
    many = sorted(features.weekly_demand_panel(df.repartition(7), partitions=5).collect())
    assert one == many


def test_panel_week_ids_match_calendar(spark):
    rows = _weekly_rows(range(1, 10))
    cal = {r.invoice_date: r.week_id for r in features.week_calendar(lines_df(spark, rows)).collect()}
    assert sorted(cal.values()) == list(range(1, 10))
