"""Top-k search of many queries over many vectors, block against block.

Vectors are packed into matrices of rows with neighbouring ids. Every query
block meets every candidate block once: candidate blocks are dealt into slices,
and a copy of each query block goes to every slice. A task keeps the best rows
of the query blocks that it is working on, so later blocks can be skipped or
thinned out by what was found before, and hands on ``k`` rows per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
#: Query blocks whose best rows a task keeps at once; one that comes back later starts anew.
OPEN_BLOCKS = 32
_BLOCK = "first long, ids binary, width int, values binary"


@dataclass(frozen=True)
class Block:
    ids: np.ndarray
    values: np.ndarray


class Best:
    """The ``k`` best candidates of each query so far: highest score first, ties to smaller ids."""

    def __init__(self, queries: int, k: int, dtype: np.dtype):
        least = -np.inf if dtype.kind == "f" else np.iinfo(dtype).min
        self.scores = np.full((queries, k), least, dtype)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def limit(self) -> np.ndarray:
        """Candidates scoring below this cannot enter."""
        return self.scores[:, -1]

    def merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` and ``ids`` (one row for each of ``rows``); the least score marks an empty place."""
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.ids[rows], ids])
        order = np.lexsort((ids, ~scores if scores.dtype.kind == "i" else -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def pack_blocks(vectors: DataFrame, dtype: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, vector) in order of vec_id.

    Of rows that share a vec_id the largest vector counts. Shorter vectors are
    filled up with zeros.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                width = max(map(len, part["vector"]))
                values = np.zeros((len(part), width), dtype)
                for row, vector in zip(values, part["vector"]):
                    row[:len(vector)] = vector
                ids = part["vec_id"].to_numpy(np.int64)
                yield pd.DataFrame({"first": ids[:1], "ids": [ids.tobytes()], "width": [width], "values": [values.tobytes()]})

    return (vectors.where("vec_id is not null").repartitionByRange("vec_id").groupBy("vec_id")
            .agg(F.max("vector").alias("vector")).mapInPandas(pack, _BLOCK))


def search(queries: DataFrame, candidates: DataFrame, k: int, dtype: str,
           compare: Callable[[Block, Block, Best], None]) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best candidates of each query, never the query's own id.

    Both tables have vec_id and vector; ``compare`` offers a block's candidates to a ``Best``.
    """
    slices = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = pack_blocks(queries, dtype).select(
        F.struct("*").alias("query"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    dealt = pack_blocks(candidates, dtype).select(F.struct("*").alias("block"), F.pmod(F.xxhash64("first"), F.lit(slices)).cast("int").alias("slice"))
    kind = np.dtype(dtype)

    def unpack(row) -> Block:
        return Block(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["values"], kind).reshape(len(row["ids"]) // 8, row["width"]))

    def rows(query: Block, best: Best) -> pd.DataFrame:
        found = best.ids < np.iinfo(np.int64).max
        return pd.DataFrame({"query_id": np.repeat(query.ids, found.sum(1)), "vec_id": best.ids[found], "score": best.scores[found]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        working: dict[int, tuple[Block, Best]] = {}
        for batch in batches:
            for asked_row, block_row in zip(batch["query"], batch["block"]):
                first = asked_row["first"]
                if first not in working:
                    if len(working) == OPEN_BLOCKS:
                        yield rows(*working.pop(next(iter(working))))
                    query = unpack(asked_row)
                    working[first] = query, Best(len(query.ids), k, kind)
                compare(working[first][0], unpack(block_row), working[first][1])
        for query, best in working.values():
            yield rows(query, best)

    score_type = "double" if kind.kind == "f" else "long"
    # The copies are too many to go through the driver, which Spark would try: it takes them for as small as the query blocks alone.
    found = asked.join(dealt.hint("merge"), "slice").select("query", "block").mapInPandas(run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def all_finite(vector: str):
    """True for vectors without null, NaN or infinite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
