"""Nearest neighbours by inner product, with 8-bit matrix tiles.

A tile of 8-bit products gives every pair's inner product up to a known error:
with ``a = s*p + e`` and ``b = t*q + f``, where rounding leaves ``|e| <= s/2``
and ``|f| <= t/2`` in every component, the true value is within
``(t * |a|_1 + s * |t*q|_1) / 2`` of ``s*t*(p.q)``. Only pairs that can still
be among a query's best are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.vector_blocks import Best, Block, all_finite, search


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit rows and the scale of each."""
    scale = np.maximum(np.abs(values).max(1, initial=0) / 127, np.finfo(float).tiny)
    return np.rint(values / scale[:, None]).astype(np.int8), scale


def compare(query: Block, block: Block, best: Best) -> None:
    width = min(query.values.shape[1], block.values.shape[1])
    asked, values = query.values[:, :width], block.values[:, :width]
    (p, s), (q, t) = quantised(asked), quantised(values)
    tile = p.astype(np.float32) @ q.T.astype(np.float32)  # exact up to 1,040 components, and nearly so beyond
    near = tile * (s[:, None] * t)
    error = (np.abs(asked).sum(1)[:, None] * t + s[:, None] * (np.abs(q.astype(np.int32)).sum(1) * t)) / 2 * 1.001
    own = query.ids[:, None] == block.ids
    k = best.scores.shape[1]
    limit = best.limit()
    if len(values) > k:
        surely = np.where(own, -np.inf, near - error)
        limit = np.maximum(limit, np.partition(surely, -k, axis=1)[:, -k])
    row, column = np.nonzero((near + error >= limit[:, None]) & ~own)
    if not len(row):
        return
    exact = np.empty(len(row))
    for at in range(0, len(row), 1 << 16):
        part = slice(at, at + (1 << 16))
        exact[part] = (asked[row[part]] * values[column[part]]).sum(1)
    rows, counts = np.unique(row, return_counts=True)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    scores = np.full((len(rows), counts.max()), -np.inf)
    ids = np.full(scores.shape, np.iinfo(np.int64).max)
    at = np.repeat(np.arange(len(rows)), counts)
    scores[at, place], ids[at, place] = exact, block.ids[column]
    best.merge(rows, scores, ids)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query over ``vectors`` (vec_id, embedding), ties to smaller ids.

    Vectors that are null, zero or hold null or non-finite components take no part.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.where(all_finite("embedding") & F.exists("embedding", lambda x: x != 0)).select(
            "vec_id", F.col("embedding").cast("array<double>").alias("vector"))

    return search(usable(queries), usable(vectors), k, "float64", compare)
