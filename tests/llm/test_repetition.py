"""Periodic runs against a plain search. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from pricelens.llm import jobs, repetition


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    """Stretch by stretch for every period; the shortest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in runs))


def some_texts():
    draw = random.Random(4)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "a b " * 4, "a\x0bb\x0ca  b a\tb\r\na b", "é é x " * 9, "word " * 3000, "Ab aB " * 2500]
    for _ in range(400):
        words = []
        while len(words) < draw.randrange(200):
            part = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 30]))]
            words += part * draw.randrange(1, 8) + part[:draw.randrange(len(part))]
        texts.append(" ".join(words))
    part = [str(draw.random()) for _ in range(700)]
    return texts + [" ".join(["x", *part * 5, *part[:99], "y", *part[:50] * 30, *part])]


def test_runs_equal_a_plain_search(spark):
    texts = some_texts()
    rows = [(i, t, "mine") for i, t in enumerate(texts)] + [(None, "b " * 9, ""), (3, "c " * 9, ""), (4, texts[4], "mine")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = repetition.find_runs(table).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [tuple(r) for r in row["runs"]] == plain_runs(words_of(row["text"])), row["text"][:200]


def test_a_run_that_ends_anywhere_is_found_once(spark):
    """Multiples of a short period must not leave parts of the run behind."""
    texts = [" ".join(str(i % period) for i in range(length)) for period in (1, 2, 3, 5, 6) for length in range(100, 180, 3)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repetition.find_runs(table).collect():
        assert [tuple(r) for r in row["runs"]] == plain_runs(row["text"].split()), row["text"]


def test_report_names_the_longest_run_and_collapses_the_text(spark):
    texts = some_texts()[:60]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in jobs.run_report(table).collect():
        words = words_of(texts[row["doc_id"]])
        runs = plain_runs(words)
        start, period, length = min(runs, key=lambda r: (-r[2], r[0], r[1]), default=(None, None, None))
        listed = "".join(f"{s},{n},{p}\n" for s, p, n in runs)
        assert tuple(row)[1:] == (len(runs), start, length, period, 1000 * length // period if runs else None,
                                  hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed(words, runs).encode()).hexdigest())
    assert jobs.run_report(table.limit(0)).count() == 0
