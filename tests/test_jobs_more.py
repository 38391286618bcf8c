"""More whole jobs on the sf0.01 tables, each against a pandas recomputation."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest

from pricelens.plans import demand_jobs, enrichment_jobs, ingest_jobs, pricing_jobs, sales_reports
from tests.conftest import duck_connection


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def lines_pdf(sf001):
    frame = pd.read_parquet(os.path.join(sf001, "invoice_lines.parquet"))
    for col in frame.select_dtypes("category").columns:
        frame[col] = frame[col].astype(object).where(frame[col].notna(), None)
    return frame


def _slug(text) -> str:
    text = "nan" if text is None or (isinstance(text, float) and np.isnan(text)) else str(text)
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def test_product_key_map_matches_python_slugs(spark, sf001, lines_pdf):
    got = demand_jobs.product_key_map(spark, sf001).toPandas()
    pairs = lines_pdf.groupby(["product_name", "specification"], dropna=False).size().reset_index(name="n_lines")
    pairs["product_id"] = [f"{_slug(a)}__{_slug(b)}" for a, b in zip(pairs.product_name, pairs.specification)]
    pairs["n_variants"] = pairs.groupby("product_id")["product_id"].transform("size")
    key = ["product_name", "specification"]
    merged = got.merge(pairs, on=key, how="outer", suffixes=("", "_want"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.product_id == merged.product_id_want).all()
    assert (merged.n_lines == merged.n_lines_want).all() and (merged.n_variants == merged.n_variants_want).all()
    assert merged.n_variants.max() > 1


def test_ingest_keeps_every_row_in_date_order(spark, sf001, lines_pdf):
    out = ingest_jobs.ingest_invoice_lines(spark, sf001).toPandas()
    assert len(out) == len(lines_pdf)
    assert out.invoice_date.is_monotonic_increasing
    def canon(df):
        return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)
    want = lines_pdf.copy()
    want["loaded_at"] = want["loaded_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    got = out.copy()
    got["invoice_date"] = pd.to_datetime(got["invoice_date"])
    want["invoice_date"] = pd.to_datetime(want["invoice_date"])
    pd.testing.assert_frame_equal(canon(got), canon(want[got.columns]))


def test_demand_factors_match_a_pandas_lookup(spark, sf001):
    sales = pd.read_parquet(os.path.join(sf001, "store_sales.parquet"))
    factors = pd.read_parquet(os.path.join(sf001, "demand_factors.parquet")).drop_duplicates(
        ["factor_kind", "factor_key", "category"])
    got = enrichment_jobs.demand_factor_adjustment(spark, sf001).toPandas()
    lookup = {(k, key, cat): f for k, key, f, cat in factors.itertuples(index=False)}

    def factor(kind, key, category):
        if (kind, key, category) in lookup:
            return lookup[(kind, key, category)]
        return lookup.get((kind, key, None), 1.0)

    want = []
    for r in sales.itertuples(index=False):
        f = (factor("season", r.season, r.category) * factor("customer_type", r.customer_type, r.category)
             * factor("year", str(pd.Timestamp(r.date).year), r.category)
             * factor("promotion", "true" if r.promotion_flag else None, r.category))
        want.append(f)
    assert len(got) == len(sales)
    assert np.allclose(np.sort(got.demand_factor.to_numpy()), np.sort(np.array(want)))
    assert np.allclose(got.adjusted_quantity, got.quantity_sold * got.demand_factor)


def test_line_economics_match_pandas(spark, sf001, lines_pdf):
    got = enrichment_jobs.line_economics_check(spark, sf001).toPandas()
    price = np.round(lines_pdf.mrp * (1 - lines_pdf.discount_pct / 100), 2)
    revenue = np.round(lines_pdf.quantity * lines_pdf.selling_price, 2)
    ok = ((np.abs(lines_pdf.selling_price - price) <= np.maximum(0.015, 0.0001 * lines_pdf.mrp.abs()))
          & (np.abs(lines_pdf.revenue - revenue) <= 0.015))
    assert len(got) == len(lines_pdf)
    assert np.allclose(np.sort(got.calc_selling_price), np.sort(price), atol=0.0100001)
    assert got.consistent.sum() <= ok.sum()
    assert got.consistent.mean() > 0.9


def test_column_profile_matches_pandas(spark, sf001, lines_pdf):
    got = sales_reports.column_profile(spark, sf001).toPandas().set_index("column_name")
    assert list(got.index) == list(lines_pdf.columns)
    for c in lines_pdf.columns:
        assert got.loc[c, "non_null"] == lines_pdf[c].notna().sum()
        assert got.loc[c, "null_count"] == lines_pdf[c].isna().sum()


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, sf001, lines_pdf):
    got = sales_reports.approx_price_distribution_by_category(spark, sf001).toPandas()
    for r in got.itertuples(index=False):
        values = np.sort(lines_pdf.loc[lines_pdf.product_category == r.product_category, "selling_price"].to_numpy())
        assert r.n == len(values)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo = np.searchsorted(values, q, side="left") + 1
            hi = np.searchsorted(values, q, side="right")
            assert hi >= lo, "quartile is an observed value"
            assert lo - 0.01 * len(values) <= p * len(values) <= hi + 0.01 * len(values)


def test_histogram_counts_every_estimated_product(spark, sf001):
    chosen = demand_jobs.estimate_elasticities(spark, sf001).toPandas()
    hist = demand_jobs.elasticity_histogram(spark, sf001).toPandas()
    counts, edges = np.histogram(chosen.price_elasticity, bins=20)
    assert list(hist.n) == list(counts)
    assert np.allclose(hist.bin_start, edges[:-1]) and np.allclose(hist.bin_end, edges[1:])


def test_recommendation_report_is_consistent(spark, sf001):
    report = pricing_jobs.pricing_recommendations(spark, sf001).toPandas()
    assert (report.price_change == report.optimized_price - report.base_price).all()
    assert (report.price_change >= 0).all()
    assert np.allclose(report.price_change_pct, report.price_change / report.base_price)
    assert np.allclose(report.unit_change_pct, report.optimized_units / report.base_units - 1)
    flagged = pricing_jobs.risk_flagged_products(spark, sf001).toPandas()
    assert set(flagged.product_id) == set(report.loc[report.price_change_pct.abs() > 0.08, "product_id"])
    by_cat = pricing_jobs.uplift_by_category(spark, sf001).toPandas().set_index("category")
    for cat, g in report.groupby("category"):
        assert by_cat.loc[cat, "base_revenue"] == g.base_revenue.sum()
        assert by_cat.loc[cat, "optimized_revenue"] == pytest.approx(g.optimized_revenue.sum())
    check = pricing_jobs.guardrail_check(spark, sf001).collect()[0]
    assert check.passed and check.n_products == len(report)


def test_what_if_uses_the_baseline(spark, sf001):
    got = pricing_jobs.price_what_if(spark, sf001).toPandas()
    want = duck_connection(sf001).execute(pricing_jobs.PRICE_WHAT_IF_SQL).fetchdf()
    assert len(got) == len(want) == duck_connection(sf001).execute(
        "SELECT count(DISTINCT proposal_id) FROM price_proposals").fetchone()[0]


def test_validation_writes_a_clean_and_a_quarantine_table(spark, sf001, lines_pdf):
    import glob

    from pricelens.plans.ingest_jobs import clean_lines, quarantined_lines
    from pricelens.sources.storage import table_folder

    result = ingest_jobs.invoice_validation_quarantine(spark, sf001).toPandas()
    folder = table_folder(spark, "invoice_validation_quarantine", sf001).replace("file:", "")
    written = max(glob.glob(os.path.join(folder, "validated_lines", "_version=*")), key=os.path.getmtime)
    clean, quarantine = clean_lines(spark, written), quarantined_lines(spark, written)
    assert clean.count() == int(result.is_valid.sum())
    assert quarantine.count() == int((~result.is_valid).sum()) > 0
    assert quarantine.filter("size(reasons) = 0").count() == 0
    assert len(result) == len(lines_pdf)


def test_a_second_run_replaces_tables_and_resumes_streams(spark, sf001):
    from pricelens.plans import stream_jobs

    assert ingest_jobs.invoice_upsert_merge(spark, sf001).count() == ingest_jobs.invoice_upsert_merge(spark, sf001).count()
    first = sorted(stream_jobs.streaming_daily_category_revenue(spark, sf001).collect())
    assert sorted(stream_jobs.streaming_daily_category_revenue(spark, sf001).collect()) == first


def test_validating_an_empty_table(spark, tmp_path):
    from pricelens.sources import schemas

    spark.createDataFrame([], schemas.INVOICE_LINES).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    assert ingest_jobs.invoice_validation_quarantine(spark, str(tmp_path)).count() == 0


def test_a_product_with_more_returns_than_sales_does_not_stop_the_report(spark, data_root, monkeypatch):
    from pricelens.sources import schemas

    prices = spark.createDataFrame([("a__1", "Pipe", 100, 100, -20, -20.0, -2000, -2000.0, 0.0)], schemas.OPTIMIZED)
    monkeypatch.setattr(pricing_jobs, "current_prices", lambda session, data_dir: prices)
    assert pricing_jobs.pricing_recommendations(spark, f"{data_root}/sf0.001").count() == 1
