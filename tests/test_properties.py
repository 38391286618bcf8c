"""Property tests: keys, rounding, and the optimiser's limits over random inputs."""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_even
from pricelens.functions.text import slug
from pricelens.operators import pricing

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=20))
def test_slug_matches_its_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(slug(F.col("t")).alias("s")).collect()]
    want = [re.sub(r"[^a-z0-9]+", "_", ("nan" if t is None else t).lower()).strip("_") for t in texts]
    # Java and Python agree on lower-casing for these inputs except a few special letters.
    for g, w, t in zip(got, want, texts):
        if t is None or t.isascii():
            assert g == w


@SETTINGS
@given(st.lists(st.decimals(min_value=-10000, max_value=10000, places=3, allow_nan=False), min_size=1,
                max_size=30))
def test_half_even_rounding_of_decimal_values(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    want = [float(decimal.Decimal(repr(float(v))).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_EVEN))
            for v in values]
    assert got == want


products = st.lists(st.tuples(
    st.sampled_from(["Pipe", "Fitting", "Irrigation", "Motor"]),
    st.integers(min_value=1, max_value=50000),
    st.integers(min_value=1, max_value=100000),
    st.one_of(st.none(), st.floats(min_value=-3, max_value=2, allow_nan=False)),
), min_size=1, max_size=12)


@SETTINGS
@given(products)
def test_search_stays_between_base_and_exact_optimum(spark, rows):
    df = spark.createDataFrame([(f"p{i}", c, p0, q0, p0 * q0, e) for i, (c, p0, q0, e) in enumerate(rows)],
                               "product_id string, product_category string, base_price bigint, units_sold bigint, "
                               "revenue bigint, price_elasticity double")
    rules = pricing.default_pricing_rules(spark)
    limits = {r.category: r for r in rules.collect()}
    search = {r.product_id: r for r in pricing.optimize_prices(df, rules, "search", 50).collect()}
    exact = {r.product_id: r for r in pricing.optimize_prices(df, rules, "exact").collect()}
    for i, (cat, p0, q0, e) in enumerate(rows):
        s, x = search[f"p{i}"], exact[f"p{i}"]
        rule = limits[cat.lower()]
        cap = p0 + min(rule.max_abs_increase, rule.max_pct_increase * p0)
        for r in (s, x):
            assert r.optimized_price >= p0
            assert r.optimized_price <= round(cap) + 1
            assert r.optimized_units >= q0 * (1 - rule.max_unit_drop) * (1 - 1e-9)
            assert r.optimized_revenue >= p0 * q0 * (1 - 1e-12)
        assert s.optimized_revenue <= x.optimized_revenue * (1 + 1e-9)
