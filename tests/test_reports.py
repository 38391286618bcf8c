"""Profiling, descriptive metrics and distributions on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pricelens.operators import distribution, metrics, profiling
from pricelens.operators.reporting import recommendation_follow_up
from pricelens.sources import schemas
from tests.builders import line, lines_df


def test_grouped_totals_drop_null_keys_and_sum_all_null_to_zero(spark):
    rows = [line(customer_type="a", revenue=1.0), line(customer_type=None, revenue=2.0),
            line(customer_type="b", revenue=None)]
    out = [(r.customer_type, r.revenue) for r in metrics.customer_revenue_share(lines_df(spark, rows)).collect()]
    assert out == [("a", 1.0), ("b", 0.0)]


def test_single_line_month_has_null_spread(spark):
    rows = [line(invoice_date="2024-01-02", selling_price=10.0), line(invoice_date="2024-01-03", selling_price=12.0),
            line(invoice_date="2024-02-02", selling_price=10.0)]
    out = {(r.year, r.month): r.price_std for r in metrics.price_volatility_by_month(lines_df(spark, rows)).collect()}
    assert out[(2024, 1)] == pytest.approx(np.std([10, 12], ddof=1))
    assert out[(2024, 2)] is None


def test_monthly_average_keeps_empty_months(spark):
    rows = [line(invoice_date="2024-01-05", selling_price=10.0), line(invoice_date="2024-01-20", selling_price=20.0),
            line(invoice_date="2024-03-30", selling_price=30.0)]
    out = [(r.month_end, r.avg_price) for r in metrics.monthly_avg_price(lines_df(spark, rows)).collect()]
    assert out == [(dt.date(2024, 1, 31), 15.0), (dt.date(2024, 2, 29), None), (dt.date(2024, 3, 31), 30.0)]


def test_box_plot_statistics(spark):
    rows = [line(selling_price=float(v)) for v in (1, 2, 3, 4, 5, 100)]
    out = distribution.price_distribution_by_category(lines_df(spark, rows)).collect()[0]
    assert (out.q1, out.median, out.q3) == (2.25, 3.5, 4.75)
    assert (out.lower_whisker, out.upper_whisker, out.n_outliers) == (1.0, 5.0, 1)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quartiles_match_numpy_with_repeats(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.lognormal(3, 1, 501), 1)
    values = np.concatenate([values, values[:50]])
    rows = [line(selling_price=float(v), product_category="Pipe") for v in values]
    out = distribution.price_distribution_by_category(lines_df(spark, rows)).collect()[0]
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    assert (out.q1, out.median, out.q3) == pytest.approx((q1, med, q3))
    fence_lo, fence_hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = values[(values >= fence_lo) & (values <= fence_hi)]
    assert out.lower_whisker == inside.min() and out.upper_whisker == inside.max()
    assert out.n_outliers == int(((values < fence_lo) | (values > fence_hi)).sum())


def test_approximate_quartiles_are_observed_values_within_one_percent_of_rank(spark):
    values = np.arange(1, 2001, dtype=float)
    rows = [line(selling_price=float(v)) for v in values]
    out = distribution.approx_price_distribution_by_category(lines_df(spark, rows)).collect()[0]
    assert out.n == 2000
    for p, q in ((0.25, out.q1), (0.5, out.median), (0.75, out.q3)):
        assert q in values and abs(q - p * 2000) <= 20


def test_below_cost_counts_and_percentage(spark):
    rows = [line(selling_price=9.0, unit_cost=10.0), line(selling_price=10.0, unit_cost=10.0),
            line(selling_price=11.0, unit_cost=10.0)]
    out = profiling.price_below_cost_cases(lines_df(spark, rows)).collect()[0]
    assert (out["count"], out.percentage) == (1, 33.33)
    summary = profiling.data_quality_summary(lines_df(spark, rows + [line(unit_cost=None)])).collect()[0]
    assert (summary.n_rows, summary.n_columns, summary.below_cost_count, summary.below_cost_pct) == (4, 18, 1, 25.0)


def test_column_profile_counts_nulls(spark):
    rows = [line(brand=None), line(brand="x"), line(brand=None, unit_cost=None)]
    out = {r.column_name: r for r in profiling.column_profile(lines_df(spark, rows)).collect()}
    assert len(out) == 18
    assert (out["brand"].data_type, out["brand"].non_null, out["brand"].null_count) == ("string", 1, 2)
    assert out["invoice_date"].data_type == "date" and out["loaded_at"].data_type == "timestamp"


def test_top_products_rank_and_share(spark):
    rows = [line(product_name=name) for name, n in (("a", 5), ("b", 3), ("c", 3), ("d", 1)) for _ in range(n)]
    top = [(r.rank, r.product_name, r.transactions)
           for r in metrics.top_products_by_transactions(lines_df(spark, rows), 2).collect()]
    assert top == [(1, "a", 5), (2, "b", 3)]
    shares = {r.product_name: r.percent for r in metrics.top_product_transaction_percent(lines_df(spark, rows), 3).collect()}
    assert shares == {"a": 45.5, "b": 27.3, "c": 27.3}


def test_average_price_trend_rounds_half_to_even(spark):
    rows = [line(invoice_date="2024-01-02", selling_price=2.67), line(invoice_date="2024-01-03", selling_price=2.68),
            line(invoice_date="2023-01-03", selling_price=1.0), line(invoice_date="2023-01-04", selling_price=1.03)]
    out = {r.year: r.avg_selling_price for r in metrics.avg_price_trend(lines_df(spark, rows)).collect()}
    assert out == {2023: 1.02, 2024: 2.68}


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 10.0)], "price_elasticity double")
    out = distribution.equal_width_histogram(df, "price_elasticity", 5).collect()
    assert [r.n for r in out] == [2, 1, 0, 0, 1]
    assert out[0].bin_start == 0.0 and out[-1].bin_end == 10.0
    flat = spark.createDataFrame([(0.5,), (0.5,)], "price_elasticity double")
    out = distribution.equal_width_histogram(flat, "price_elasticity", 4).collect()
    assert [r.n for r in out] == [0, 0, 2, 0] and out[0].bin_start == 0.0 and out[-1].bin_end == 1.0
    empty = spark.createDataFrame([(None,)], "price_elasticity double")
    assert distribution.equal_width_histogram(empty, "price_elasticity", 4).count() == 0


def test_preview_orders_by_arrival(spark):
    rows = [line(invoice_id=i, loaded_at=dt.datetime(2024, 1, 1, 10 - i)) for i in range(1, 8)]
    out = [r.invoice_id for r in metrics.preview(lines_df(spark, rows), 3).collect()]
    assert out == [7, 6, 5]


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_histogram_matches_numpy_including_edge_values(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(0, 1, 300), np.linspace(-1, 1, 21), [0.1, 0.3, -0.7]])
    df = spark.createDataFrame([(float(v),) for v in values], "price_elasticity double")
    got = distribution.equal_width_histogram(df, "price_elasticity", 20).collect()
    counts, edges = np.histogram(values, bins=20)
    assert [r.n for r in got] == list(counts)
    assert np.allclose([r.bin_start for r in got], edges[:-1], rtol=0, atol=1e-12)


def test_follow_up_sets_what_was_sold_beside_what_was_recommended(spark):
    saved = spark.createDataFrame([("pvc_pipe__1_inch", "Pipe", 10, 11, 100, 90.0, 1000, 990.0, -0.01),
                                   ("gone__x", "Pipe", 5, 5, 10, 10.0, 50, 50.0, 0.0)], schemas.OPTIMIZED)
    lines = lines_df(spark, [line(invoice_date="2025-04-01", quantity=7, selling_price=12.0),
                             line(invoice_date="2025-04-14", quantity=7, selling_price=10.0),
                             line(invoice_date="2025-04-15", quantity=99),
                             line(invoice_date="2025-04-02", product_category="Motor")])
    rows = {r.product_id: tuple(r)[4:] for r in recommendation_follow_up(saved, lines, "2025-04-01", "2025-04-14").collect()}
    assert rows == {"pvc_pipe__1_inch": (11.0, 9.0, 7.0, 99.0, 77.0), "gone__x": (None, 1.0, 0.0, 5.0, 0.0)}
