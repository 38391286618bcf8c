"""Hot keys: one product with a third of all lines and one line copied many times."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from pricelens.operators import distribution, features, ingest, metrics
from tests.builders import line, lines_df


def _skewed_rows(n=1500, seed=7):
    """Made up for the test: product "Hot" holds a third of the lines, invoice 1 is copied 200 times."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        day = dt.date(2023, 1, 3) + dt.timedelta(days=int(rng.integers(0, 300)))
        rows.append(line(invoice_id=1000 + i, invoice_date=day, product_name="Hot" if hot else f"P{i % 17}",
                         quantity=int(rng.integers(1, 9)), selling_price=float(np.round(rng.uniform(5, 50), 2)),
                         loaded_at=dt.datetime.combine(day, dt.time(9)) + dt.timedelta(minutes=i)))
    copy = line(invoice_id=1, invoice_date="2023-05-02", product_name="Hot", loaded_at=dt.datetime(2023, 5, 2, 9))
    return rows + [dict(copy) for _ in range(200)]


def test_hot_product_panel_matches_pandas(spark):
    rows = _skewed_rows()
    df = lines_df(spark, rows).repartition(7)
    panel = features.weekly_demand_panel(df, partitions=5).toPandas()
    frame = pd.DataFrame(rows)
    frame["ws"] = [d - dt.timedelta(days=(d.weekday() - 1) % 7) for d in frame.invoice_date]
    first = min(frame.ws)
    frame["week_id"] = [(w - first).days // 7 + 1 for w in frame.ws]
    hot = frame[frame.product_name == "Hot"].groupby("week_id").agg(q=("quantity", "sum"), p=("selling_price", "mean"))
    got = panel[panel.product_id == "hot__1_inch"].set_index("week_id")
    assert len(got) == len(hot) - 2
    common = got.index
    assert (got.quantity == hot.loc[common, "q"]).all()
    assert np.allclose(got.avg_price, hot.loc[common, "p"])


def test_many_copies_collapse_to_one_version(spark):
    df = lines_df(spark, _skewed_rows()).repartition(9)
    latest = ingest.latest_versions(df)
    assert latest.count() == 1501
    assert latest.filter("invoice_id = 1").count() == 1


def test_hot_category_reports_are_exact(spark):
    rows = _skewed_rows()
    df = lines_df(spark, rows).repartition(4)
    frame = pd.DataFrame(rows)
    got = {r.product_name: r.transactions for r in metrics.product_transaction_distribution(df).collect()}
    assert got == frame.groupby("product_name").size().to_dict()
    box = distribution.price_distribution_by_category(df).collect()[0]
    q1, med, q3 = np.quantile(frame.selling_price, [0.25, 0.5, 0.75])
    assert np.allclose([box.q1, box.median, box.q3], [q1, med, q3])
