"""Calendar, inflation, dated price periods, demand factors, segment response, line economics."""

from __future__ import annotations

from pyspark.sql import functions as F

import datetime as dt
import math

import pytest

from pricelens.operators import enrichment
from tests.builders import line, lines_df

STORE = ("date date, store_id bigint, product_id string, brand string, product_name string, category string, "
         "customer_type string, season string, cost double, base_price double, actual_price double, "
         "competitor_price double, promotion_flag boolean, quantity_sold bigint, revenue double, profit double")


def _sale(**kw):
    row = dict(date=dt.date(2021, 7, 1), store_id=1, product_id="P1", brand="b", product_name="n", category="Pipe",
               customer_type="Retail", season="Monsoon", cost=5.0, base_price=10.0, actual_price=10.0,
               competitor_price=None, promotion_flag=False, quantity_sold=10, revenue=100.0, profit=50.0)
    row.update(kw)
    return tuple(row.values())


def test_calendar_flags_disagreeing_fields(spark):
    rows = [line(invoice_date="2024-01-02"), line(invoice_date="2024-02-02", season="Winter"),
            line(invoice_date="2024-06-02", month=5)]
    out = enrichment.calendar_enrichment(lines_df(spark, rows)).orderBy("month").collect()
    assert [(r.month, r.season, r.matches) for r in out] == [
        (1, "Winter", True), (2, "Pre-Monsoon", False), (6, "Monsoon", False)]


def test_inflation_index_and_single_year_correction(spark):
    rows = [line(invoice_date="2021-03-01", mrp=100.0, selling_price=90.0),
            line(invoice_date="2024-03-01", mrp=100.0, selling_price=90.0),
            line(invoice_date="2018-03-01", mrp=100.0, selling_price=90.0),
            line(invoice_date="2021-03-01", product_category="Valve")]
    rates = spark.createDataFrame([("Pipe", 0.07)], "category string, annual_rate double")
    fixes = spark.createDataFrame([(2024, 0.97)], "year bigint, correction double")
    out = {(r.year, r.product_category): r for r in enrichment.inflation_adjust(lines_df(spark, rows), rates, fixes)
           .collect()}
    assert out[(2021, "Pipe")].price_index == pytest.approx(1.07 ** 2)
    assert out[(2024, "Pipe")].price_index == pytest.approx(1.07 ** 5 * 0.97)
    assert out[(2018, "Pipe")].real_mrp == pytest.approx(100 * 1.07)
    assert out[(2021, "Valve")].price_index is None and out[(2021, "Valve")].real_selling_price is None


def test_price_periods_first_match_wins_without_duplicating_lines(spark):
    rows = [line(invoice_id=1, invoice_date="2024-01-10", selling_price=100.0),
            line(invoice_id=2, invoice_date="2024-01-21", selling_price=100.0),
            line(invoice_id=3, invoice_date="2024-01-15", selling_price=100.0)]
    periods = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 10), 1.1, 1), (2, dt.date(2024, 1, 10), dt.date(2024, 1, 20), 0.9, 2)],
        "period_id bigint, start_date date, end_date date, multiplier double, priority bigint")
    out = {r.invoice_id: r for r in enrichment.apply_price_periods(lines_df(spark, rows), periods).collect()}
    assert len(out) == 3
    assert (out[1].period_id, out[1].adjusted_price) == (1, pytest.approx(110.0))
    assert (out[2].period_id, out[2].multiplier, out[2].adjusted_price) == (None, 1.0, 100.0)
    assert out[3].adjusted_price == pytest.approx(90.0)


def test_demand_factors_prefer_category_specific_season(spark):
    sales = spark.createDataFrame([_sale(), _sale(category="Fitting", promotion_flag=True, customer_type="Farmer"),
                                   _sale(date=dt.date(2030, 1, 1), season="Winter")], STORE)
    factors = spark.createDataFrame(
        [("season", "Monsoon", 1.2, "Pipe"), ("season", "Monsoon", 1.1, None), ("customer_type", "Retail", 0.2, None),
         ("customer_type", "Farmer", 0.62, None), ("year", "2021", 0.45, None), ("promotion", "true", 1.25, None),
         ("promotion", "true", 1.25, None)],
        "factor_kind string, factor_key string, factor double, category string")
    out = enrichment.apply_demand_factors(sales, factors).orderBy("date", "category").collect()
    assert len(out) == 3
    assert out[0].demand_factor == pytest.approx(1.1 * 0.62 * 0.45 * 1.25)
    assert out[1].demand_factor == pytest.approx(1.2 * 0.2 * 0.45)
    assert out[2].demand_factor == pytest.approx(0.2)
    assert out[1].adjusted_quantity == pytest.approx(10 * 1.2 * 0.2 * 0.45)


def test_segment_response(spark):
    sales = spark.createDataFrame([_sale(actual_price=11.0), _sale(customer_type="Government", actual_price=10.0),
                                   _sale(base_price=0.0)], STORE)
    sens = spark.createDataFrame([("Retail", 1.2)], "customer_type string, sensitivity double")
    out = enrichment.segment_price_response(sales, sens).collect()
    assert out[0].response == pytest.approx(math.exp(-1.2 * 0.1))
    assert out[0].expected_quantity == pytest.approx(10 * math.exp(-0.12))
    assert (out[1].sensitivity, out[1].response) == (1.0, 1.0)
    assert out[2].price_ratio is None and out[2].response is None


def test_line_economics(spark):
    rows = [line(mrp=262.0, discount_pct=10.65, selling_price=234.1, quantity=24, revenue=5618.4, unit_cost=183.43,
                 profit=1216.08),
            line(mrp=100.0, discount_pct=10.0, selling_price=95.0, quantity=1, revenue=95.0, unit_cost=None,
                 profit=None)]
    out = enrichment.line_economics_check(lines_df(spark, rows)).collect()
    assert out[0].calc_selling_price == 234.1 and out[0].consistent
    assert out[1].calc_profit is None and not out[1].consistent


def test_inverted_period_matches_nothing(spark):
    rows = [line(invoice_id=1, invoice_date="2024-01-05", selling_price=100.0)]
    periods = spark.createDataFrame([(1, dt.date(2024, 1, 9), dt.date(2024, 1, 1), 2.0, 1)],
                                    "period_id bigint, start_date date, end_date date, multiplier double, "
                                    "priority bigint")
    out = enrichment.apply_price_periods(lines_df(spark, rows), periods).collect()[0]
    assert (out.period_id, out.multiplier, out.adjusted_price) == (None, 1.0, 100.0)


def test_percentages_are_rounded_once(spark):
    from pricelens.functions.numeric import exact_percent

    cases = [(123_450_004, 1_000_000_000, 12.35), (12_345, 100_000, 12.34), (12_355, 100_000, 12.36), (-12_345, 100_000, -12.34), (1, 0, None), (0, 5, 0.0), (1, 3, 33.33)]
    rows = spark.createDataFrame([c[:2] for c in cases], "part long, whole long")
    assert [r[0] for r in rows.select(exact_percent(F.col("part"), F.col("whole"), 2)).collect()] == [c[2] for c in cases]


def test_an_open_ended_price_period_applies(spark):
    import datetime as dt

    from pricelens.operators.enrichment import apply_price_periods

    lines = spark.createDataFrame([(dt.date(2024, 1, 1), 10.0), (dt.date(2024, 6, 1), 10.0)], "invoice_date date, selling_price double")
    periods = spark.createDataFrame([(1, dt.date(2024, 3, 1), dt.date(9999, 12, 31), 2.0, 1)],
                                    "period_id long, start_date date, end_date date, multiplier double, priority long")
    assert sorted(r["adjusted_price"] for r in apply_price_periods(lines, periods).collect()) == [10.0, 20.0]
