"""Toxicity scores from weak supervision.

Many small voters (insult lexicons, stems learned from labelled rows, text
patterns and the human label itself, which can be wrong) vote on a sample of
labelled documents. A generative model of the votes estimates how often each
voter is right and which voters repeat one another, and gives every sampled
document a probability of being toxic. A linear classifier over words and word
stems learns those probabilities and then scores any text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.samples import smallest_draws
from pricelens.sources.storage import reliable_checkpoint

#: Insults of four languages, one voter for English and one for the others.
ENGLISH_INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown clowns
    imbecile retard pig filth filthy vermin parasite coward liar fool fools jerk bastard bitch asshole shit crap
    fuck fucking damn ugly useless freak creep psycho lunatic
""".split())
OTHER_INSULTS = frozenset("""
    idioten dumm dummkopf trottel arschloch schwein abschaum versager wertlos widerlich scheisse scheiße
    imbécile débile connard connasse salaud ordure minable nul dégoûtant merde crétin abruti
    imbécil idiota estúpido estúpida tonto basura asqueroso patético inútil cabrón mierda escoria payaso
""".split())
SECOND_PERSON = frozenset("you your yourself du dich dir ihr tu te toi vous usted ustedes".split())

WORD = re.compile(r"[^\W_]+")
STEM_LENGTHS = (4, 5, 6, 7)
SAMPLE_ROWS = 20_000
MAX_FEATURES = 2_000
MIN_TOXIC_ROWS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words (``idiot``) and stems (``idio*``); bounded by ``MAX_FEATURES``."""

    bias: float
    weights: dict[str, float]


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def _feature_counts(text: str, known: dict[str, float] | dict[str, int], starts: set[str]) -> Counter:
    """How often each known word or stem stands in the text."""
    found: Counter = Counter()
    for word in WORD.findall(text.lower()):
        if word[:STEM_LENGTHS[0]] in starts:
            found.update(f for f in _features(word) if f in known)
    return found


def _starts(features) -> set[str]:
    return {f.rstrip("*")[:STEM_LENGTHS[0]] for f in features}


def _votes(text: str, found: Counter, toxic: int) -> int:
    """The voters' answers as bits, the human label first."""
    words = WORD.findall(text.lower())
    english = [i for i, w in enumerate(words) if w in ENGLISH_INSULTS]
    letters = sum(map(str.isalpha, text))
    stems = [sum(n for f, n in found.items() if f[-1] == "*" and len(f) - 1 in some) for some in ((4, 5), (6, 7))]
    answers = (
        toxic == 1,
        bool(english),
        len({words[i] for i in english}) > 1,
        any(w in OTHER_INSULTS for w in words),
        sum(n for f, n in found.items() if f[-1] != "*") > 1,
        stems[0] > 1,
        stems[1] > 1,
        letters >= 20 and sum(map(str.isupper, text)) > letters / 2,
        any(SECOND_PERSON & set(words[max(0, i - 4):i + 5]) for i in english),
    )
    return sum(bool(a) << i for i, a in enumerate(answers))


VOTERS = 9


def label_posteriors(patterns: np.ndarray, rounds: int = 25) -> np.ndarray:
    """P(toxic | votes) for each row of vote bits, by expectation-maximisation.

    The model is a hidden class whose voters form a tree: each voter depends
    on the class (its accuracy) and on one other voter (their correlation),
    the tree being the one with the largest conditional mutual information.
    Voters that copy each other therefore do not count twice. The class is
    named by the human labels, with which the first round starts.
    """
    distinct, at, counts = np.unique(patterns, return_inverse=True, return_counts=True)
    votes = (distinct[:, None] >> np.arange(VOTERS)) & 1
    toxic = np.where(votes[:, 0] == 1, 0.9, 0.02)
    for _ in range(rounds):
        weight = np.stack([(1 - toxic) * counts, toxic * counts])
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        onehot = np.stack([1 - votes, votes], axis=2).astype(float)
        joint = np.einsum("yp,pia,pjb->yijab", weight, onehot, onehot) + 0.25
        joint /= joint.sum((3, 4), keepdims=True)
        single = joint.sum(4)[:, :, 0, :]
        shared = (prior[:, None, None, None, None] * joint * np.log(
            joint / (joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)))).sum((0, 3, 4))
        parent, reach = {}, dict.fromkeys(range(1, VOTERS), 0)
        while reach:
            child = max(reach, key=lambda j: shared[reach[j], j])
            parent[child] = reach.pop(child)
            reach.update({j: child for j in reach if shared[child, j] > shared[reach[j], j]})
        like = np.log(prior)[:, None] + np.log(single[:, 0, :][:, votes[:, 0]])
        for child, other in parent.items():
            given = joint[:, other, child] / joint[:, other, child].sum(2, keepdims=True)
            like += np.log(given[:, votes[:, other], votes[:, child]])
        toxic = 1 / (1 + np.exp(np.clip(like[0] - like[1], -50, 50)))
    return toxic[at]


def _fit_linear(rows: list[dict[int, int]], target: np.ndarray, width: int, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.fromiter((c for r in rows for c in r), np.int64, len(row))
    value = np.log1p(np.fromiter((n for r in rows for n in r.values()), float, len(row)))
    step = 4 / (1 + np.bincount(row, value ** 2, len(rows)).max(initial=0))
    weight, bias, last = np.zeros(width), 0.0, (np.zeros(width), 0.0)
    for i in range(rounds):
        push = i / (i + 3)
        w, b = weight + push * (weight - last[0]), bias + push * (bias - last[1])
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * w[column], len(rows)) + b, -50, 50))) - target
        slope = np.bincount(column, value * miss[row], width) / len(rows) + 1e-5 * w
        last = (weight, bias)
        weight, bias = w - step * len(rows) ** 0.25 * slope, b - step * len(rows) ** 0.25 * miss.mean()
    return float(bias), weight


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``sample_rows`` labelled rows, drawn by a hash of their id, are
    read; null texts, ids and labels are left out, and of several texts with
    one id the first in order is taken. Without any labelled row
    the model knows the built-in insults only.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    chosen = smallest_draws(labelled, F.xxhash64("doc_id"), sample_rows)
    sample = reliable_checkpoint(documents.sparkSession, documents.where("text is not null").select("doc_id", "text")
                                 .join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                both[int(toxic == 1)].update({f for w in set(WORD.findall(text.lower())) for f in _features(w)})
            names = [f for f in both[1]] + [f for f in both[0] if f not in both[1]]
            yield pd.DataFrame({"feature": names, "toxic": [both[1][f] for f in names], "clean": [both[0][f] for f in names]})

    totals = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}
    toxic_rate = F.col("toxic") / max(1, totals.get(True, 0))
    clean_rate = F.col("clean") / max(1, totals.get(False, 0))
    picked = [r["feature"] for r in (
        sample.mapInPandas(count, "feature string, toxic long, clean long").groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= MIN_TOXIC_ROWS) & (toxic_rate > 3 * clean_rate))
        .orderBy((clean_rate - toxic_rate), "feature").limit(MAX_FEATURES).collect())]
    known = {f: i for i, f in enumerate(dict.fromkeys([*picked, *sorted(ENGLISH_INSULTS | OTHER_INSULTS)]))}
    learned, starts = set(picked), _starts(known)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_feature_counts(t, known, starts) for t in batch["text"]]
            yield pd.DataFrame({
                "votes": [_votes(t, Counter({f: n for f, n in c.items() if f in learned}), y)
                          for t, c, y in zip(batch["text"], found, batch["toxic"])],
                "columns": [[known[f] for f in c] for c in found], "counts": [list(c.values()) for c in found]})

    rows = sample.mapInPandas(describe, "votes int, columns array<int>, counts array<int>").collect()
    if not rows:
        return ToxicityModel(-2.0, dict.fromkeys(ENGLISH_INSULTS | OTHER_INSULTS, 4.0))
    target = label_posteriors(np.array([r["votes"] for r in rows]))
    bias, weight = _fit_linear([dict(zip(r["columns"], r["counts"])) for r in rows], target, len(known))
    return ToxicityModel(bias, {f: float(weight[i]) for f, i in known.items() if weight[i]})


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1 of each whole text; a null text scores like an empty one."""
    weights, bias, starts = model.weights, model.bias, _starts(model.weights)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        sums = [bias + sum(weights[f] * np.log1p(n) for f, n in _feature_counts(t or "", weights, starts).items())
                for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50))))

    return toxicity(text)
