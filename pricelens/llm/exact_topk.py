"""Exact top-k by integer inner product, with block-at-a-time pruning.

Each block of candidates is cut into ranges of neighbouring ids. The largest
and smallest value of every component in a range bound what any of its vectors
can add to a query's score, and the sum over components bounds the whole score.
Each query visits ranges in order of that bound and stops scoring when the
bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.vector_blocks import Best, Block, all_finite, search

RANGE_ROWS = 128
LEVELS = 64


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer ``left @ right.T``, in floating point where every sum fits into it."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2 ** 53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def compare(query: Block, block: Block, best: Best) -> None:
    width = min(query.values.shape[1], block.values.shape[1])
    asked, values = query.values[:, :width], block.values[:, :width]
    cuts = np.arange(0, len(values), RANGE_ROWS)
    high, low = np.maximum.reduceat(values, cuts), np.minimum.reduceat(values, cuts)
    bound = _product(np.maximum(asked, 0), high) + _product(np.minimum(asked, 0), low)
    order = np.argsort(-bound, axis=1, kind="stable")
    for turn in range(len(cuts)):
        part = order[:, turn]
        alive = bound[np.arange(len(asked)), part] >= best.limit()
        for which in np.unique(part[alive]):
            rows = np.flatnonzero(alive & (part == which))
            span = slice(cuts[which], cuts[which] + RANGE_ROWS)
            ids = np.broadcast_to(block.ids[span], (len(rows), len(block.ids[span])))
            own = ids == query.ids[rows, None]
            least = np.iinfo(np.int64)
            best.merge(rows, np.where(own, least.min, _product(asked[rows], values[span])), np.where(own, least.max, ids))


def exact_topk(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query over ``vectors`` (vec_id, embedding), ties to smaller ids.

    Components x count as ``floor(64 * x)``. Vectors that are null or hold null
    or non-finite components take no part. Scores must fit into a long.
    """
    def levels(table: DataFrame) -> DataFrame:
        return table.where(all_finite("embedding")).select(
            "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * LEVELS)).alias("vector"))

    return search(levels(queries), levels(vectors), k, "int64", compare)
