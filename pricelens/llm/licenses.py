"""Licence notices in texts.

A classifier reads one paragraph at a time, with the lines of wrapped text joined
and comment marks taken off: logistic regression over sparse word n-grams, with
one output per licence family and one for ordinary text.
It learns from headings and short standard notices, varied by leaving out words and adding
names and years, and from a bounded sample of the corpus's own paragraphs. The
probability from which a family is believed is calibrated on paragraphs that
were not trained on. Every family is weighed against ordinary text, as a paragraph
can name several. One counts only if a notice of its own is the closest to the
paragraph or stands in it complete. SPDX tags name their licences in a fixed
form and are read as such.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.samples import smallest_draws

#: Usual wordings of licence notices, by SPDX-like family name.
NOTICES = {
    "MIT": (
        "MIT License", "License: MIT", "MIT licensed",
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Apache License", "License: Apache", "Licensed under the Apache 2.0 license", "Apache licensed",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache 2.0 license.",
    ),
    "GPL": (
        "GNU General Public License", "GPL License", "License: GPL", "Licensed under the GPL", "GPLv3 License", "License: GPLv3", "GPLv2 License", "License: GPLv2",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Distributed under the GNU GPL version 2 or later.",
    ),
    "LGPL": (
        "GNU Lesser General Public License", "LGPL License", "License: LGPL", "Licensed under the LGPL",
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU Affero General Public License", "AGPL License", "License: AGPL", "Licensed under the AGPL", "AGPLv3 License", "License: AGPLv3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "EPL": (
        "Eclipse Public License", "EPL License", "License: EPL", "Licensed under the EPL",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    ),
    "BSD": (
        "BSD License", "License: BSD", "BSD 3-Clause License", "BSD 2-Clause License", "BSD licensed",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "MPL-2.0": (
        "Mozilla Public License", "License: MPL 2.0", "Licensed under MPL 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0 International", "License: CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike 4.0 International", "License: CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial 4.0 International", "License: CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "CC0": (
        "CC0 1.0 Universal", "License: CC0 1.0",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released into the public domain under CC0 1.0.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form without the prior written permission of the publisher.",
    ),
}
#: Ordinary sentences with words of licences, so that single words do not decide.
ORDINARY = (
    "You need a driving license to rent a car.", "The general public may visit the gardens free of charge.",
    "She moved to Boston to study at MIT.", "The Apache helicopter is used by several armies.",
    "The software was released in spring and has two versions.", "He reserved a table for four, all by himself.",
    "The licensed premises close at eleven.", "Creative work needs common sense.", "The public library has a copy of the book.",
    "We run Apache 2.0 on the old server.", "All the rooms were reserved.", "The foundation gave free meals to the public.", "This work is hard.",
)
FAMILIES = tuple(NOTICES)
#: Beginnings of SPDX identifiers, the longer ones first, and their families.
SPDX_FAMILIES = (
    ("licenseref-proprietary", "Proprietary"), ("cc-by-nc-", "CC-BY-NC"), ("cc-by-sa-", "CC-BY-SA"), ("apache-2.0", "Apache-2.0"),
    ("mpl-2.0", "MPL-2.0"), ("cc-by-", "CC-BY"), ("lgpl-", "LGPL"), ("agpl-", "AGPL"), ("epl-", "EPL"), ("cc0-", "CC0"), ("gpl-", "GPL"), ("bsd-", "BSD"), ("mit", "MIT"),
)
_ID = r"\(*[\w.+-]+\)*"
SPDX_TAG = re.compile(rf"SPDX-License-Identifier:\s*({_ID}(?:\s+(?:AND|OR|WITH)\s+{_ID})*)", re.IGNORECASE)
WORD = re.compile(r"\w+")
#: Signs that open or close a line of a comment.
COMMENT = re.compile(r"^\s*(?:#+|//+|/?\*+/?|;+|--+|%+|<!--+|\.\.)\s*|\s*(?:\*+/|--+>)\s*$")
SAMPLE_PARAGRAPHS = 4_000
MIN_SHARED = 0.5


def _words(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def _grams(words: list[str]) -> set:
    return {*words, *zip(words, words[1:])}


NOTICE_PAIRS = {name: [frozenset(zip(w, w[1:])) for w in map(_words, notices)] for name, notices in NOTICES.items()}
#: The notices, by number, that each word pair stands in, and how many pairs a text must share with each.
PAIR_NOTICES: dict[tuple[str, str], list[int]] = {}
NEEDED = [MIN_SHARED * len(notice) for notices in NOTICE_PAIRS.values() for notice in notices]
for _number, _notice in enumerate(n for notices in NOTICE_PAIRS.values() for n in notices):
    for _pair in _notice:
        PAIR_NOTICES.setdefault(_pair, []).append(_number)


def _near_a_notice(pairs: set) -> bool:
    """Whether ``pairs`` has enough in common with any notice; most texts end at the first step."""
    shared = Counter(n for pair in pairs & PAIR_NOTICES.keys() for n in PAIR_NOTICES[pair])
    return any(count >= NEEDED[n] for n, count in shared.items())


def tagged_families(paragraph: str) -> list[str]:
    """Families that the SPDX tags of a paragraph name, each once."""
    ids = [i.strip("()").lower() for tag in SPDX_TAG.findall(paragraph) for i in re.split(r"\s+(?:AND|OR|WITH)\s+", tag, flags=re.IGNORECASE)]
    return list(dict.fromkeys(f for i in ids if (f := next((f for start, f in SPDX_FAMILIES if i.startswith(start)), None))))


def split_paragraphs(text: str) -> list[tuple[int, str]]:
    """Paragraphs with the number of their first line: lines without comment marks, joined until one ends a sentence or is empty."""
    found, lines, first = [], [], 0
    for number, line in enumerate(text.split("\n")):
        line = COMMENT.sub("", line)
        if line.strip():
            first = first if lines else number
            lines.append(line)
        if lines and (not line.strip() or line.rstrip()[-1] in ".:!?"):
            found.append((first, " ".join(lines)))
            lines = []
    return [*found, (first, " ".join(lines))] if lines else found


@dataclass(frozen=True)
class LicenseModel:
    """Weights per n-gram for every family and, last, for ordinary text."""

    grams: dict
    weights: np.ndarray
    threshold: float

    def probabilities(self, words: list[str]) -> np.ndarray:
        rows = [self.grams[g] for g in _grams(words) if g in self.grams]
        score = self.weights[-1] + self.weights[rows].sum(0) / max(1, len(rows)) ** 0.5
        score = np.exp(score - score.max())
        return score / score.sum()

    def classify_all(self, paragraph: str) -> list[tuple[str, float, float]]:
        """Family, probability and share of word pairs in common with its closest notice, the likeliest family first."""
        words = _words(paragraph)
        pairs = set(zip(words, words[1:]))
        if not _near_a_notice(pairs):
            return []
        chance = self.probabilities(words)
        chance = chance[:-1] / (chance[:-1] + chance[-1])
        shared = [max(len(pairs & notice) / len(notice) for notice in notices) for notices in NOTICE_PAIRS.values()]
        least = max(MIN_SHARED, max(shared))
        return [(FAMILIES[i], float(chance[i]), shared[i]) for i in np.argsort(-chance, kind="stable")
                if shared[i] >= least and chance[i] >= self.threshold]

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """The likeliest family, as in ``classify_all``; None for other text."""
        return next(iter(self.classify_all(paragraph)), None)

    def notices(self, paragraph: str) -> list[tuple[str, float, float]]:
        """All families that a paragraph names, by tags first, in the form of ``classify``."""
        if "spdx" not in paragraph.lower():
            return self.classify_all(paragraph)
        tagged = tagged_families(paragraph)
        found = self.classify_all(SPDX_TAG.sub(" ", paragraph))
        return [(f, 1.0, 1.0) for f in tagged] + [f for f in found if f[0] not in tagged]


def _examples(paragraphs: list[str]) -> tuple[list[list[str]], np.ndarray]:
    texts, labels = [], []
    for family, notices in enumerate(NOTICES.values()):
        for words in map(_words, notices):
            fewer = [words[:i] + words[i + 1:] for i in range(len(words))] if len(words) > 4 else []
            for variant in (words, ["copyright", "2021", "the", "authors", *words], *fewer):
                texts.append(variant), labels.append(family)
    for words in map(_words, (*ORDINARY, *paragraphs)):
        texts.append(words), labels.append(len(FAMILIES))
    return texts, np.array(labels)


def train(paragraphs: list[str], rounds: int = 300) -> LicenseModel:
    """Fit on the notices and on ``paragraphs`` of ordinary text, half of which only calibrate the threshold."""
    texts, labels = _examples(paragraphs[::2])
    grams = {g: i for i, g in enumerate(dict.fromkeys(g for t, y in zip(texts, labels) if y < len(FAMILIES) for g in _grams(t)))}
    found = [[grams[g] for g in _grams(t) if g in grams] for t in texts]
    row, column = np.repeat(np.arange(len(found)), list(map(len, found))), np.array([c for f in found for c in f], np.int64)
    value = 1 / np.sqrt(np.array(list(map(len, found))))[row]
    weights, target = np.zeros((len(grams) + 1, len(FAMILIES) + 1)), np.eye(len(FAMILIES) + 1)[labels]
    balance = (1 / np.bincount(labels, minlength=len(FAMILIES) + 1).clip(1))[labels][:, None]
    for _ in range(rounds):
        score = np.tile(weights[-1], (len(found), 1))
        np.add.at(score, row, value[:, None] * weights[column])
        chance = np.exp(score - score.max(1, keepdims=True))
        miss = (chance / chance.sum(1, keepdims=True) - target) * balance
        slope = np.zeros_like(weights)
        np.add.at(slope, column, value[:, None] * miss[row])
        slope[-1] = miss.sum(0)
        weights -= slope + 1e-4 * weights
    model = LicenseModel(grams, weights, 0.5)
    plain = [(chance[:-1] / (chance[:-1] + chance[-1])).max() for p in (*ORDINARY, *paragraphs[1::2]) for chance in [model.probabilities(_words(p))]]
    return LicenseModel(grams, weights, float(max(0.5, np.quantile(plain, 0.999))))


def fit(documents: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenseModel:
    """Train with up to ``sample_paragraphs`` paragraphs of ``documents`` (doc_id, text) as ordinary text.

    One paragraph of each sampled document is taken, drawn by hash of id and
    text, so that copies of a text fill no more than their share; paragraphs
    that share half of a notice's word pairs are left out. Of a line longer
    than 2,000 characters the model learns from the first 2,000.
    """
    lines, draw = F.split("text", "\n"), F.xxhash64("doc_id", "text")
    line = F.substring(F.element_at(lines, (F.pmod(draw, F.size(lines)) + 1).cast("int")), 1, 2000)
    drawn = smallest_draws(documents.select(draw.alias("draw"), line.alias("line")), F.col("draw"), sample_paragraphs)
    paragraphs = [r["line"] for r in drawn.collect() if r["line"]]

    def ordinary(paragraph: str) -> bool:
        words = _words(paragraph)
        pairs = set(zip(words, words[1:]))
        return all(len(pairs & notice) < MIN_SHARED * len(notice) for notices in NOTICE_PAIRS.values() for notice in notices)

    return train([p for p in paragraphs if ordinary(p)])


def license_notices(text: Column, model: LicenseModel) -> Column:
    """Licences that each whole text names: number of the paragraph's first line, family, probability, similarity. Empty for a null text."""
    @F.pandas_udf("array<struct<paragraph:int,family:string,probability:double,similarity:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"paragraph": i, "family": found[0], "probability": found[1], "similarity": found[2]}
                           for i, p in split_paragraphs(t or "") for found in model.notices(p)] for t in texts], dtype=object)

    return scan(text)
