"""Corpus operations on texts against plain Python versions. All rows, names and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import xxhash

from pricelens.llm import licenses, mixing, pieces, private_data, repeats, secrets, simhash, spans, toxicity

ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "é 😀 ▁   x\0y", "a" * 60_000, "word " * 20_000, "same text here", "same text here"]


def table(spark, texts, **more):
    """Documents with ids from 0 and an extra column whose name an operator also uses."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return table(spark, ["x"]).where("doc_id < 0")


# -- SimHash ---------------------------------------------------------------

def plain_fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition(spark, odd):
    found = {r["doc_id"]: int(r["fingerprint"], 16) for r in simhash.near_duplicates(odd).collect()}
    assert found == {i: plain_fingerprint(t) for i, t in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_fingerprints_at_most_two_bits_apart_are_linked(spark, crowded):
    from pricelens.llm.components import connected_components
    draw = random.Random(1)
    near = [0]
    for _ in range(300):  # a chain of near copies, and values far from all others
        near.append(near[draw.randrange(len(near))] ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    values = list(dict.fromkeys(near[::2] + [draw.getrandbits(64) for _ in range(50)]))
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            group[i] = min(group[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= 2)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"), crowded)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == group


def test_lookups_of_fingerprints_are_not_broadcast(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(simhash, "reliable_checkpoint", lambda session, df: df)
    links = simhash.fingerprint_links(spark.range(50).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint")))
    links.collect()
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(spark, nothing):
    text = " ".join(f"word{i}" for i in range(400))
    docs = table(spark, [text, text, text + " end", "quite another text", None])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 3, 4} <= ids and 1 not in ids
    assert simhash.near_duplicates(nothing).count() == 0


def test_repeated_rows_leave_one_row(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(1, text, "a"), (1, text, "a"), (2, "another text", "b"), (2, "quite something else", "b"), (None, "no id", "c"), (None, "no id", "c"),
            (None, None, "d"), (5, text + " end", "e"), (6, "still new", "f")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").repartition(4))
    assert kept.columns == ["doc_id", "text", "a.b"]
    assert sorted(r[2] for r in kept.collect()) == ["a", "b", "c", "d", "f"]


# -- spans -----------------------------------------------------------------

def digits(value):
    return re.sub("[^0-9]", "", value)


def luhn(value):
    total = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits(value))))
    return 14 <= len(digits(value)) <= 19 and total % 10 == 0


PRIVATE = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(m[0])),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
]
SECRET = [
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def plain_spans(text, kinds):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if valid(m))


@pytest.mark.parametrize("module, kinds, letters", [
    (private_data, PRIVATE, "12 .+-@a_(é"), (secrets, SECRET, ["token", "AKIA", "A1", "=", ": ", "'", "ab12", " ", "x", "é"])])
def test_fixed_forms_match_plain_search(spark, module, kinds, letters):
    draw = random.Random(2)
    texts = [*ODD_TEXTS, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 4111 1111 1111 1111", "passwd: token: abcdefgh secret=token=abcdef", "+1 (555) 123-4567)"]
    texts += ["".join(draw.choice(letters) for _ in range(60)) for _ in range(800)]
    found = spans.find_spans(table(spark, texts).select("doc_id", "text"), module.KINDS)
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert got == {i: plain_spans(t, kinds) for i, t in enumerate(texts)}


def test_terms_that_reveal_an_address_are_hidden(spark, nothing):
    # Invented people: the name stands nowhere but beside the address, the other words do.
    texts = [f"{w} Zebulon wrote from zeb@corp.example about {w} things" for w in ("red", "blue", "green", "odd", "even")]
    texts += [f"things about {i} were wrote from here" for i in range(80)]
    docs = table(spark, texts)
    hidden = private_data.hide_private_data(docs)
    assert hidden.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert found[0] == "red [TERM] wrote from [EMAIL] about red things"
    assert all(found[i] == texts[i] for i in range(5, len(texts)))
    assert private_data.private_spans(nothing).count() == 0


def test_revealing_terms_are_hidden_in_every_text(spark):
    # Invented people: the name also stands far from its address, in a text without one and in a row without an id.
    texts = [f"{w} Zebulon wrote from zebulon@corp.example about {w} things" for w in map("item{}".format, range(40))]
    texts[0] += " were wrote from here about things" * 10 + ", says ZEBULON."
    texts += ["things about Zebulon were wrote from here"] + [f"things about {i} were wrote from here" for i in range(300)]
    docs = table(spark, texts).selectExpr("nullif(doc_id, 40) doc_id", "text")
    found = {r["doc_id"]: r["text"] for r in private_data.hide_private_data(docs).collect()}
    assert found[0].endswith(", says [TERM].") and "[TERM] wrote from [EMAIL] about" in found[0]
    assert found[None] == "things about [TERM] were wrote from here"
    assert all(found[i] == texts[i] for i in range(41, len(texts)))
    spans_found = {r["doc_id"]: r["spans"] for r in private_data.private_spans(docs).collect()}
    assert [(s["start"], s["end"]) for s in spans_found[None]] == [(13, 20)]


def test_an_address_seen_once_has_revealing_terms(spark):
    # Invented people: one name stands only beside its address, the other one also in other texts.
    texts = ["things from Zebulon at zeb@corp.example about here", "things from Quentin at quen@corp.example about here",
             "about Quentin here", "things from Quentin", "things from here about " * 40_000]
    found = {r["doc_id"]: r["text"] for r in private_data.hide_private_data(table(spark, texts)).collect()}
    assert found[0] == "things from [TERM] at [EMAIL] about here"
    assert found[1] == "things from Quentin at [EMAIL] about here"
    assert all(found[i] == texts[i] for i in range(2, len(texts)))


def test_rare_words_beside_an_address_stay_if_they_are_as_common_elsewhere(spark):
    # Invented words that all stand once, beside addresses seen once and away from them; one name stands by its address in three texts.
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(9))
    texts = [" ".join([*(word() for _ in range(40)), f"{word()}@corp.example", *(word() for _ in range(40))]) for _ in range(60)]
    texts += [f"{word()} Zebulon at zeb@corp.example {word()}" for _ in range(3)]
    found = {r["doc_id"]: r["text"] for r in private_data.hide_private_data(table(spark, texts)).collect()}
    assert all(found[i] == re.sub(r"\S+@\S+", "[EMAIL]", texts[i]) for i in range(60))
    assert all(found[i] == re.sub(r"\S+@\S+", "[EMAIL]", texts[i]).replace("Zebulon", "[TERM]") for i in range(60, 63))


def test_entropy_of_sliding_windows(spark):
    from math import log2
    values = ["abcdefghij0123456789", "a" * 30, "a" * 20 + "bcdefghij0123456789xyz", "short"]

    def plain(value):
        windows = [value[i:i + 20] for i in range(len(value) - 19)]
        return max((-sum(w.count(c) / 20 * log2(w.count(c) / 20) for c in set(w)) for w in windows), default=None)

    from pyspark.sql import functions as F
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(secrets.highest_entropy(F.col("v"))).collect()]
    assert got == [None if (p := plain(v)) is None else pytest.approx(p, abs=1e-9) for v in values]


def test_random_strings_are_secrets_and_known_forms_are_not(spark):
    # Invented keys.
    texts = ["key aB3xQ9zLk2Pw8RtY5uVn7 end", "550e8400-e29b-41d4-a716-446655440000", "usr/local/lib/python3/site-packages/x",
             "Donaudampfschifffahrtsgesellschaft", "2024-01-01-2024-12-31-0000"]
    got = [len(r["spans"]) for r in secrets.secret_spans(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [1, 0, 0, 0, 0]


def test_whole_keys_are_found_also_short_ones(spark):
    # Invented keys: one holds a fixed form, one stands in a fixed form, two are short.
    long = "Zk3xQ9vLmPw7TRy0123456789abcdef01234567zRt8KqWxYbN2"
    texts = [f"see {long} there", f"token={long}", "aB3xQ9zLk2Pw8RtY5u", "x9Kq2LmZ7vTb", "iPhone12ProMax", "version2Release", "Zusammenhang12"]
    got = [[(s["start"], s["end"]) for s in r["spans"] if s["kind"] == 3] for r in secrets.secret_spans(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[(4, 4 + len(long))], [], [(0, 18)], [(0, 12)], [], [], []]
    assert secrets.secret_spans(table(spark, texts).limit(0)).count() == 0


def test_random_letters_are_secrets_and_compounds_are_not(spark):
    # Invented keys.
    keys = ["qXvTzRkWpLmNbJhGfDsYc", "key is kqzvxwjthbpgmdcyfrnl", "my-key-of-the-service-ZqWvKxTgBpMjRdHcFnLy", "ab QJXKVZWPGHMBTDFCYLNR"]
    words = ["Donaudampfschifffahrtsgesellschaft", "getElementsByTagNameAndClass", "state-of-the-art-technology", "MAX_CONNECTION_TIMEOUT_SECONDS",
             "anticonstitutionnellement", "abcdefghijklmnopqrstuvwxyz", "-" * 40, "x" * 60_000]
    got = [len(r["spans"]) for r in secrets.secret_spans(table(spark, keys + words)).orderBy("doc_id").collect()]
    assert got == [1] * len(keys) + [0] * len(words)


# -- repeated passages ---------------------------------------------------------

@pytest.mark.parametrize("limits", [{}, {"open_strings": 40}, {"hash_bits": 6}, {"open_strings": 40, "hash_bits": 3}])
def test_repeated_strings_are_removed_as_by_brute_force(spark, nothing, limits):
    draw = random.Random(3)
    base = "".join(draw.choice("abcd é") for _ in range(400))
    texts = [base[(a := draw.randrange(300)):a + draw.randrange(100)] + draw.choice(["", "x", "yy"]) + base[:draw.randrange(90)]
             + "z" * draw.choice([0, 49, 50, 51, 120]) for _ in range(200)] + ODD_TEXTS
    first, wanted = {}, {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for j in range(len(raw) - 49):
            if first.setdefault(raw[j:j + 50], i) < i:
                gone[j:j + 50] = b"\1" * 50
        wanted[i] = bytes(b for b, g in zip(raw, gone) if not g), len(re.findall(b"\1+", gone))
    rows_at_once = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for rows in ("10000", "7"):  # few rows at once, so that anchors span several batches
        spark.conf.set(rows_at_once, rows)
        try:
            got = {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in repeats.drop_repeats(table(spark, texts).repartition(5), **limits).collect()}
        finally:
            spark.conf.unset(rows_at_once)
        assert got == wanted
    assert repeats.drop_repeats(nothing).count() == 0


# -- mixing ----------------------------------------------------------------

def test_mix_meets_every_target(spark, odd, nothing):
    draw = random.Random(4)
    docs = table(spark, ["w " * draw.randrange(1, 60) for _ in range(600)] + ODD_TEXTS)
    rows = mixing.mix(docs, keep=["doc_id", "source"]).collect()
    again = mixing.mix(docs.repartition(7), keep=["doc_id", "source"]).collect()
    assert sorted((r["document"]["doc_id"], r["copies"]) for r in rows) == sorted((r["document"]["doc_id"], r["copies"]) for r in again)
    for source in {r["document"]["source"] for r in rows}:
        own = [r for r in rows if r["document"]["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 1
        assert max(r["copies"] for r in own) <= 3
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mixed_documents(nothing).count() == 0


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 90), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources).collect()}
    # Weights: a 5, b 2, c 1, null 5. Capped: a at 30, c at 0, null at 270; b takes the rest.
    assert got == pytest.approx({"a": 30.0, "b": 800.0, "c": 0.0, None: 270.0})


# -- pieces ----------------------------------------------------------------

@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_sampled_pieces_decode_to_the_text(spark, odd, vocabulary):
    from pyspark.sql import functions as F
    coded = odd.withColumn("ids", pieces.sample_pieces(F.col("doc_id"), F.col("text"), vocabulary))
    rows = coded.withColumn("back", pieces.decode_pieces(F.col("ids"), vocabulary)).collect()
    assert all(r["back"] == r["text"] for r in rows)
    again = {r["doc_id"]: r["ids"] for r in coded.repartition(3).collect()}
    assert all(again[r["doc_id"]] == r["ids"] for r in rows)


def test_cuts_are_drawn_in_proportion_to_their_weight(vocabulary):
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p}

    def cuts(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in ids:
                for rest, weight in cuts(text[n:]):
                    yield (ids[text[:n]], *rest), weight / (ids[text[:n]] + pieces.RANK_OFFSET)

    chances = dict(cuts(" the"))
    draws = 20_000
    got = [tuple(e.tolist()) for e in pieces.encode_texts(list(range(draws)), [" the"] * draws, vocabulary)]
    for cut, weight in chances.items():
        assert abs(got.count(cut) / draws - weight / sum(chances.values())) < 0.02


def test_long_texts_are_encoded_part_by_part(spark, nothing, vocabulary):
    from pyspark.sql import functions as F
    draw = random.Random(8)
    texts = [t for t in ODD_TEXTS if t is not None] + ["".join(draw.choice([" ", "  ", "\n", "the", "é", "word", "."]) for _ in range(500)) for _ in range(20)]
    whole = pieces.encode_texts(list(range(len(texts))), texts, vocabulary)
    for key, (text, ids) in enumerate(zip(texts, whole)):
        assert pieces.encode_long_text(key, text, vocabulary, size=70 if len(text) < 5000 else 9000).tolist() == ids.tolist()
    long = spark.createDataFrame([(1, "some words\n " * 100_000), (2, "short"), (None, None)], "doc_id long, text string").coalesce(1)
    ids = pieces.sample_pieces(F.col("doc_id"), F.col("text"), vocabulary)
    assert long.where(~pieces.decode_pieces(ids, vocabulary).eqNullSafe(F.col("text"))).count() == 0
    assert nothing.select(ids).count() == 0


# -- classifiers -----------------------------------------------------------

def test_samples_hold_the_smallest_draws(spark, nothing):
    from pyspark.sql import functions as F
    from pricelens.llm.samples import smallest_draws
    rows, draw = spark.range(20_000), F.xxhash64("id")
    wanted = {r[0] for r in rows.orderBy(draw).limit(500).collect()}
    assert {r[0] for r in smallest_draws(rows, draw, 500).collect()} == wanted
    assert smallest_draws(rows, draw, 30_000).count() == 20_000
    assert smallest_draws(nothing, F.xxhash64("doc_id"), 5).count() == 0


def test_toxicity_on_held_out_rows(spark, odd, nothing):
    from pyspark.sql import functions as F
    draw = random.Random(5)
    plain = "the a house river walks green under slowly table over paper seven lamp stone".split()
    # Invented insults that no built-in list has, so they must be learned.
    rude = ["grumfelix", "grumfelo", "idiot"]
    rows = []
    for i in range(600):
        words = [draw.choice(plain) for _ in range(30)]
        toxic = i % 6 == 0
        if toxic:
            words[3], words[9] = draw.choice(rude), draw.choice(rude)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    held = docs.where("doc_id % 5 = 0").select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in held) >= 0.95 * len(held)
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.score(F.col("text"), model)).collect())
    unlearned = toxicity.fit(nothing, docs.select("doc_id", "toxic").limit(0))
    assert [r[0] >= 0.5 for r in table(spark, ["you idiot", "a lamp"]).orderBy("doc_id").select(toxicity.score(F.col("text"), unlearned)).collect()] == [True, False]


def test_license_notices(spark, odd, nothing):
    from pyspark.sql import functions as F
    texts = ["Some text here.\nReleased under the MIT License.", "Copyright 2020 Jo Doe. Licensed under CC BY-NC 4.0.",
             "You need a driving license.\nThe general public is free.", None, ""]
    model = licenses.fit(odd)
    got = [[(n["paragraph"], n["family"]) for n in r[0]] for r in
           table(spark, texts).orderBy("doc_id").select(licenses.license_notices(F.col("text"), model)).collect()]
    assert got == [[(1, "MIT")], [(0, "CC-BY-NC")], [], [], []]
    assert licenses.fit(nothing).classify("All rights reserved.")[0] == "Proprietary"


def test_license_headings_tags_and_other_wordings():
    model = licenses.train([])
    wanted = {
        "MIT License": ["MIT"], "# The MIT License (MIT)": ["MIT"], "SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"], "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": ["GPL", "MIT"],
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["CC-BY-NC"], "SPDX-License-Identifier: ISC": [],
        "Distributed under the MIT license.": ["MIT"], "The code is available under the Apache License 2.0": ["Apache-2.0"],
        "Apache License, Version 2.0, January 2004": ["Apache-2.0"], "GNU GENERAL PUBLIC LICENSE": ["GPL"], "Version 3 of the GNU Lesser General Public License": ["LGPL"],
        "BSD 2-Clause License": ["BSD"], "Mozilla Public License Version 2.0": ["MPL-2.0"], "License: GPLv3": ["GPL"],
        "She lost her license at MIT.": [], "We run Apache 2.0 there.": [], "The general public needs no license.": [],
    }
    assert {text: [n[0] for n in model.notices(text)] for text in wanted} == wanted


def test_wrapped_headers_and_several_licenses():
    model = licenses.train([])
    headers = {
        """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.""": ["GPL"],
        """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Affero General Public License as published by
 * the Free Software Foundation, either version 3 of the License.
 */""": ["AGPL"],
        "it under the terms of the GNU General Public License as published by": ["GPL"],
        "it under the terms of the GNU Lesser General Public License as published by": ["LGPL"],
        "Eclipse Public License - v 2.0": ["EPL"],
        "Dual licensed under the MIT license and the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL"],
        "// Licensed under the Apache License,\n// Version 2.0 (the \"License\");": ["Apache-2.0"],
    }
    found = {text: sorted({n[0] for _, paragraph in licenses.split_paragraphs(text) for n in model.notices(paragraph)}) for text in headers}
    assert found == headers
    assert licenses.split_paragraphs("a\nb.\n\n c \nd") == [(0, "a b."), (3, " c  d")] and licenses.split_paragraphs("") == []


def test_digest_of_no_spans_is_that_of_an_empty_string(spark):
    from pricelens.llm import jobs
    row = jobs._span_report(secrets.secret_spans(table(spark, [None])), secrets.NAMES, 3).first()
    assert row["base_sha256"] == hashlib.sha256(b"").hexdigest() and row["spans"] == ""
