"""Personal data in texts: fixed forms, and terms that give a person away.

Addresses, numbers and cards are found by their form. A term beside them, such
as a name or a nickname, can still tell whose they were. How much it tells is
measured over the whole corpus: the pointwise mutual information of term and
address, as a share of the information that the address itself carries. It is
1 for a term that stands nowhere else, and less the fewer different surroundings
speak for it. Terms at or above ``MIN_DISCLOSURE`` are hidden wherever they
stand, in every text.

A word that stands once in the corpus stands beside an address by chance as
often as anywhere else. How often that is, is measured away from all addresses.
If chance explains more than ``MAX_CHANCE`` of the once-only words beside
addresses, one surrounding is not taken as evidence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.spans import SPANS, Kind, find_spans, masked
from pricelens.sources.storage import checkpoint_root


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Card numbers have 14 to 19 digits whose check sum ends in 0."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: The look-behinds and possessive repeats keep each search linear in the text without changing a match.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(10, 15)),
)
TERM = len(KINDS)
NAMES = [*(k.name for k in KINDS), "term"]

WORDS = (Kind("word", r"(?<!\p{L})\p{L}{3,}+"),)
NEAR_CHARACTERS = 60
#: Each term is taken to stand this many times more where the address is not, which weakens rare terms most.
UNSEEN = 0.5
MIN_DISCLOSURE = 0.95
MAX_CHANCE = 0.2


def _row_key() -> Column:
    """Finds a row's terms again. Rows that share a key lose nothing, since a revealing term is hidden in all of them."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def _plain(text: Column) -> Column:
    """``text`` with e-mail addresses blanked out at equal length, since their parts are no words of the text."""
    pattern = KINDS[0].pattern
    blanks = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: F.repeat(F.lit(" "), F.length(v)))
    parts = F.zip_with(F.split(text, pattern, -1), blanks, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit(""))))
    return F.when(F.contains(text, F.lit("@")), F.array_join(parts, "")).otherwise(text)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORDS[0].pattern), F.lit(0))


def revealing_terms(documents: DataFrame) -> DataFrame:
    """Terms, in lower case, that reveal a protected value beside them: ``term``.

    Copies of one passage count as one surrounding, so they add no support.
    All counts cover the whole corpus.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/private-{uuid.uuid4().hex}"
    found = find_spans(documents.select("text"), KINDS).where(F.size("spans") > 0)
    # Windows are one character wider on either side, so that words cut by their edge can be told and left out.
    near = (found.select(F.monotonically_increasing_id().alias("row"), _plain(F.col("text")).alias("text"), F.explode("spans").alias("span"))
            .select("row", "text", F.lower("span.value").alias("entity"),
                    (F.col("span.start") - NEAR_CHARACTERS).alias("from"), (F.col("span.end") + NEAR_CHARACTERS).alias("upto"),
                    F.explode(F.array(
                        F.struct(F.greatest(F.col("span.start") - NEAR_CHARACTERS - 1, F.lit(0)).alias("at"), F.col("span.start").alias("to")),
                        F.struct(F.col("span.end").alias("at"), (F.col("span.end") + NEAR_CHARACTERS + 1).alias("to")))).alias("side"))
            .select("row", "entity", "from", "upto", F.col("side.at").alias("at"),
                    F.substring("text", F.col("side.at") + 1, F.col("side.to") - F.col("side.at")).alias("around")))
    near = find_spans(near, WORDS, "around", "words").select(
        "row", "entity", "from", "upto", "at", F.xxhash64("around").alias("context"), F.explode("words").alias("word"))
    (near.where((F.col("at") + F.col("word.start") >= F.col("from")) & (F.col("at") + F.col("word.end") <= F.col("upto")))
     .select("row", "entity", "context", F.lower("word.value").alias("term"), (F.col("at") + F.col("word.start")).alias("start"))
     .write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")

    entities = near.select("row", "entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("entity_rows"))
    (near.groupBy("entity", "term").agg(F.count_distinct("row", "start").alias("together"), F.count_distinct("context").alias("contexts"))
     .join(entities, "entity").write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")

    # Counted before the join, so that frequent words arrive as one row from each part of the corpus.
    (documents.select(F.explode(_words(_plain(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("rows"))
     .groupBy(F.lower("word").alias("term")).agg(F.sum("rows").alias("everywhere")).write.parquet(f"{folder}/counts"))
    terms = spark.read.parquet(f"{folder}/counts")
    pairs.join(terms, "term").write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    corpus = (documents.agg(F.sum(F.length("text") / (2 * NEAR_CHARACTERS) + 1).alias("places"))
              .join(F.broadcast(_chance(counted, terms, entities))))
    # Disclosure is log2(share * places / entity_rows) / log2(places / entity_rows), written without a division by zero.
    # The share of a term's places that are beside the address is estimated from different surroundings only.
    share = F.col("contexts") / (F.col("contexts") * F.col("everywhere") / F.col("together") + UNSEEN)
    rarity = F.col("entity_rows") / F.col("places")
    (counted.join(F.broadcast(corpus)).where((rarity < 1) & (share >= F.pow(rarity, F.lit(1 - MIN_DISCLOSURE))))
     .where((F.col("contexts") > 1) | (F.col("once") * F.col("near_places") <= MAX_CHANCE * F.col("near_once") * (F.col("places") - F.col("near_places"))))
     .select("term").distinct().write.parquet(f"{folder}/terms"))
    return spark.read.parquet(f"{folder}/terms")


def _chance(counted: DataFrame, terms: DataFrame, entities: DataFrame) -> DataFrame:
    """One row: words that stand once in the corpus, beside addresses (``near_once``) and elsewhere (``once``), and ``near_places``."""
    single = F.col("everywhere") == 1
    near = counted.where(single).agg(F.count_distinct("term").alias("near_once"))
    everywhere = terms.where(single).agg(F.count("*").alias("all_once"))
    places = entities.agg((F.coalesce(F.sum("entity_rows"), F.lit(0)) / 2).alias("near_places"))  # each side of an address is half a place
    return near.join(everywhere).join(places).select("near_once", (F.col("all_once") - F.col("near_once")).alias("once"), "near_places")


def _with_spans(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``rows``, which have ``text`` and ``row_key``, with the ``spans`` of all personal data, sorted by position."""
    # Spark sends the written terms to all tasks if they are few and else joins by term.
    words = documents.select(_row_key(), F.explode(F.array_distinct(_words(_plain(F.col("text"))))).alias("word"))
    terms = (words.join(revealing_terms(documents), F.lower("word") == F.col("term"))
             .groupBy("row_key").agg(F.array_join(F.collect_set("word"), "|").alias("words")))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), "words", F.lit(r")(?!\p{L})"))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    found = find_spans(rows.join(terms, "row_key", "left").select(*columns, pattern.alias("pattern"), _plain(F.col("text")).alias("plain")), KINDS)
    found = find_spans(found, (Kind("term", F.col("pattern")),), "plain", "terms")
    named = F.transform("terms", lambda s: s.withField("kind", F.lit(TERM)))
    return found.select(*columns, F.array_sort(F.concat("spans", named.cast(SPANS))).alias("spans"))


def private_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``: all personal data of each whole text, sorted by position.

    Null texts have no spans.
    """
    return _with_spans(documents.select("doc_id", "text", _row_key()), documents).select("doc_id", "text", "spans")


def hide_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data replaced by its kind, such as ``[EMAIL]``; all rows and columns stay."""
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    hidden = _with_spans(documents.select(row, "text", _row_key()), documents).select("row", masked(F.col("text"), F.col("spans"), NAMES).alias("text"))
    return hidden.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))
