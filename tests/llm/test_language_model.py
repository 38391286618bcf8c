"""The language model against plain counts and its own normalisation. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import language_model


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def texts_in_two_tongues(count, seed):
    """Words follow each other within one of two vocabularies, which counts alone can't tell."""
    draw = random.Random(seed)
    return [" ".join(f"{tongue}{int(draw.expovariate(0.01))}" for _ in range(draw.randrange(1, 60)))
            for tongue in draw.choices(["Ab", "é"], k=count)]


@pytest.fixture(scope="module")
def texts():
    return [None, "", " \n", "x" * 5000, "x" * 5000, "once " * 9000, "a\x0bb\x1cc", *texts_in_two_tongues(600, 1)]


@pytest.mark.parametrize("frequent", [1 << 18, 50])
def test_counts_and_base_score_are_exact(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "STEPS", 3)
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    more = ["Ab1 unheard Ab7777777 of", "y" * 5000]
    rows = [*enumerate(texts + more), (None, "ab1"), (3, texts[3]), (3, "another text"), (4, texts[4])]
    scored = language_model.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), language_model.fit(train))
    counts = Counter(t for text in texts for t in tokens(text))
    size = sum(counts.values()) + len(counts) + 1
    expected = [(i is None, i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                 sum(math.log10((counts[w] + 1) / size) for w in tokens(t))) for i, t in rows]
    found = sorted((r["doc_id"] is None, *r) for r in scored.collect())
    expected.sort()
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected])


def test_probabilities_add_up_to_one(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "OWN_SYMBOLS", 20)
    monkeypatch.setattr(language_model, "SYMBOLS", 20 + language_model.ENDINGS)
    model = language_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert np.power(10, model.log_probabilities().astype(float)).sum(1) == pytest.approx(np.ones(language_model.SYMBOLS), abs=1e-4)
    # One-word texts: the word after the start, then the end. Dividing by the latter leaves the chance of the first word.
    words = sorted({word for text in texts for word in tokens(text) if word})
    table = model.log_probabilities()
    first = np.array([model.vocabulary.symbols(language_model.pa.array([word]))[1][0] for word in words])
    one_word = spark.createDataFrame([*enumerate(words)], "doc_id long, text string")
    total = sum(10 ** (r["score"] - table[first[r["doc_id"]], 0]) for r in language_model.score(one_word, model).collect())
    unseen = (np.power(10, table[0, 20:]) / model.vocabulary.groups).sum()
    assert total + unseen + 10 ** table[0, 0] == pytest.approx(1, abs=1e-3)


def test_context_helps_on_new_texts(spark, texts):
    model = language_model.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    new = spark.createDataFrame([*enumerate(texts_in_two_tongues(200, 2))], "doc_id long, text string")
    base, score = map(sum, zip(*((r["base_score"], r["score"]) for r in language_model.score(new, model).collect())))
    assert score > base
    assert language_model.score(new.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score(table, language_model.fit(table.limit(0))).first()
    assert row["n_known"] == 0 and row["base_score"] == 0 and math.isfinite(row["score"])
