"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def smallest_draws(rows: DataFrame, draw: Column, size: int) -> DataFrame:
    """The ``size`` rows with the smallest ``draw``, a 64-bit hash; all rows, if there are fewer.

    Hashes are even, so how small a draw must be follows from the number of
    rows. Only rows below that, about ``size`` in all, are sorted and moved;
    without it every partition would hand on ``size`` rows.
    """
    share = (size + 6 * size ** 0.5 + 20) / max(1, rows.count())
    near = rows if share >= 1 else rows.where(draw <= int((2 * share - 1) * (2 ** 63 - 1)))
    return near.orderBy(draw, *near.columns).limit(size)
