"""Ranked search against a plain scorer. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pricelens.llm import lexical_search

ODD = [None, "", " ,;\n", "It's A-B_c é😀 É x\x7fy", "one", "one", "one " * 700, "é" * 50_000, "w1 w2 " * 3000]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in documents if i is not None]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(term for _, c in counts for term in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for (i, c), size in zip(counts, sizes):
            m = 50 + 50 * size * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted if t in c)
            scores += [(-score, i)] * (score > 0)
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("chunk", [8_000_000, 20_000])
def test_ranking_equals_plain_scores(spark, tmp_path, monkeypatch, chunk):
    from pricelens.llm import words
    monkeypatch.setattr(words, "CHUNK_BYTES", chunk)
    draw = random.Random(3)
    texts = [*ODD, *(" ".join(f"W{int(draw.expovariate(0.05))}" for _ in range(draw.randrange(1, 80))) for _ in range(3000))]
    documents = [*enumerate(texts), (None, "w1 w2"), (12, "w3 another text of number twelve"), (13, texts[13])]
    queries = [(i, " ".join(f"w{int(draw.expovariate(0.03))}" for _ in range(12))) for i in range(30)]
    queries += [(40, None), (41, "é"), (42, ODD[3]), (1, "w5 one"), (None, "w1"), (43, "unheard of"), (44, "one ONE w1")]
    spark.createDataFrame(documents, "doc_id long, text string").withColumn("term", lexical_search.F.lit(1)).repartition(3).transform(
        lexical_search.build_index).write.parquet(str(tmp_path / "index"))
    found = lexical_search.search(spark.read.parquet(str(tmp_path / "index")),
                                  spark.createDataFrame(queries, "item_id long, text string"), 20)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(documents, queries, 20))


def test_empty_tables_give_no_results(spark):
    documents = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    queries = documents.withColumnRenamed("doc_id", "item_id")
    nothing = lexical_search.build_index(documents.limit(0))
    assert lexical_search.search(nothing, queries, 5).count() == 0
    assert lexical_search.search(lexical_search.build_index(documents), queries.limit(0), 5).count() == 0
