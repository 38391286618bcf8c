"""Secrets in texts: fixed forms, and strings that look random.

Random strings are found by the Shannon entropy of a window that slides over
each candidate. One step of the window changes two character counts, so the
entropy follows from the last one: with ``n`` characters in the window it is
``log2(n) - sum(c * log2(c)) / n``, and only two terms of the sum change. The
limit depends on the characters that a candidate is made of. Forms that are
known to be harmless are on an allow-list. Strings without a digit are harmless
if they read like words: most neighbouring letters of words and compounds form
pairs that are common in European languages, those of random keys do not.
Strings too short for the window get a smaller one, and must mix capital and
small letters with digits without reading like words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.spans import Kind, find_spans

KINDS = (
    Kind("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+",
         lambda v: F.length(F.regexp_extract(v, r"^[A-Za-z_]+[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)$", 1)) >= 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}+"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
)
WINDOW = 20
SHORT_WINDOW, SHORT_ENTROPY = 12, 3.2
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+" % SHORT_WINDOW
MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9]+$"
LETTERS = r"^[A-Za-z/_=+-]+$"
#: Character classes and the bits per character from which a window looks random; the first that fits counts.
MIN_ENTROPY = (
    (r"^[0-9a-fA-F]+$", 3.0),
    (LETTERS, 3.1),
    (r"^[A-Za-z0-9]+$", 3.6),
    (r"^[A-Za-z0-9+/_=-]+$", 3.8),
)
#: Letter pairs that are common in English, German, French and Spanish words.
COMMON_PAIRS = (
    r"a[bcdghilmnprstuvy]|b[aelu]|c[aehiklortu]|d[adeios]|e[acdefghilmnpqrstuvxz]|f[aefilorstu]|"
    r"g[ehirsu]|h[aeilnortu]|i[abcdefglmnoprstvz]|j[a]|k[eist]|l[adeilostuy]|"
    r"m[aeiop]|n[acdefgikostuz]|o[bcdfhilmnoprstuvw]|p[aefiloprtuy]|q[u]|r[acdegikmnorstuyz]|"
    r"s[aceghiopstu]|t[acehioprstuyz]|u[aeghilmnprstx]|v[aei]|w[ahior]|x[cpt]|"
    r"y[ps]|z[eu]"
)
#: Share of common pairs in every window of a compound. A window of random letters reaches it about once in a hundred times.
MIN_COMMON = 0.65
#: The alphabet, plain numbers and dates, UUIDs, and paths of short lower-case names.
ALLOWED = (
    r"^(?i:abcdefghijklmnopqrstuvwxyz)+$",
    r"^[0-9/_=+-]+$",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^/?(?:[a-z0-9_-]{1,15}/)+[a-z0-9_-]{0,15}$",
)


def _part(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest entropy, in bits per character, of any ``window`` characters in a row; null for shorter strings."""

    def count(text: Column, character: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, character, F.lit("")))

    def character(place: Column) -> Column:
        return F.substring(value, place, F.lit(1))

    def enter(total: Column, place: Column) -> Column:
        seen = count(F.substring(value, F.lit(1), place - 1), character(place))
        return total + _part(seen + 1) - _part(seen)

    def slide(state: Column, place: Column) -> Column:
        kept = F.substring(value, place - window + 1, F.lit(window - 1))
        left, entered = count(kept, character(place - window)), count(kept, character(place))
        total = state["total"] - _part(left + 1) + _part(left) + _part(entered + 1) - _part(entered)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    first = F.aggregate(F.sequence(F.lit(1), F.lit(window)), F.lit(0.0), enter)
    start = F.struct(first.alias("total"), first.alias("least"))
    rest = F.when(F.length(value) > window, F.sequence(F.lit(window + 1), F.length(value))).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(rest, start, slide, lambda state: state["least"])
    return F.when(F.length(value) >= window, math.log2(window) - least / window)


def reads_like_words(value: Column) -> Column:
    """True if common letter pairs prevail in each ``WINDOW`` characters in a row."""

    def common(place: Column) -> Column:
        part = F.lower(F.substring(value, place, F.lit(WINDOW)))
        return F.regexp_count(part, F.lit(f"(?={COMMON_PAIRS})")) >= MIN_COMMON * F.regexp_count(part, F.lit("(?=[a-z]{2})"))

    return F.forall(F.sequence(F.lit(1), F.greatest(F.length(value) - WINDOW + 1, F.lit(1))), common)


def _parts(value: Column, step: int = 200) -> Column:
    """``value`` in short parts that hold all its windows, as reaching far into a long string takes long."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - WINDOW + 1, F.lit(1)), F.lit(step))
    return F.transform(starts, lambda at: F.substring(value, at, F.lit(step + WINDOW - 1)))


def looks_random(value: Column) -> Column:
    limit = F.coalesce(*(F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in MIN_ENTROPY))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    short = value.rlike(MIXED) & ~reads_like_words(value) & (highest_entropy(value, SHORT_WINDOW) >= SHORT_ENTROPY)
    return F.when(F.length(value) < WINDOW, short).when(allowed, False).when(value.rlike(LETTERS) & F.forall(_parts(value), reads_like_words), False).otherwise(
        F.exists(_parts(value), lambda part: highest_entropy(part) >= limit))


RANDOM = Kind("random", CANDIDATE, looks_random)
NAMES = [*(k.name for k in KINDS), RANDOM.name]


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: all secrets of each whole text, sorted by position.

    Random strings that lie within a fixed form are left out; one that reaches
    beyond it stays whole, so no part of a key is missed. Null texts have no spans.
    """
    found = find_spans(documents.select("doc_id", "text"), (*KINDS, RANDOM))
    fixed = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return found.select("doc_id", F.filter("spans", lambda s: (s["kind"] < len(KINDS)) | ~F.exists(
        fixed, lambda f: (f["start"] <= s["start"]) & (s["end"] <= f["end"]))).alias("spans"))
