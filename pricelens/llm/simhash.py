"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint has 64 bits in two segments. Of two fingerprints that differ in
at most two bits, one segment differs in at most one. So each fingerprint is
entered in a table under the value of each segment, looks up the 33 values at
most one bit away from its own, and is compared in full with what it finds.

Large groups of near copies share segment values, and comparing all that meet
there would grow with the square of the group. Such crowded entries are split by
the other segment, see ``_crowd_links``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.sources.storage import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS, SEGMENT_BITS = 2, 32
#: Table entries with more fingerprints than this are split by the other segment. The links found are the same.
CROWDED = 8
HASH_SEED = 42
_CHUNK = 1 << 16


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and the six ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:shingles].tolist(), ends[len(words) - shingles:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, shingles, _CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                              for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK])), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text's word shingles as a signed long; zero for a text without words."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _ball(value: Column, bits: int) -> Column:
    """``value`` and all values that differ from it in one of its lowest ``bits`` bits."""
    return F.array(value, *(value.bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(bits)))


def _segments(value: Column, bits: int = 0) -> Column:
    """Number and value of each segment, and of all values that differ in one of its lowest ``bits`` bits."""
    def entries(number: int) -> Column:
        part = F.shiftrightunsigned(value, number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        return F.transform(_ball(part, bits), lambda v: F.struct(F.lit(number).alias("number"), v.alias("value")))

    return F.flatten(F.array(*map(entries, range(SEGMENTS))))


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def fingerprint_links(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints at most two bits apart.

    ``fingerprints`` has one row per distinct ``fingerprint`` and its ``node``.
    The links form exactly the groups that all close pairs would form.
    """
    place = F.row_number().over(Window.partitionBy("segment").orderBy("node"))
    # One row more than the limit tells that an entry is crowded; the rest of it need not travel.
    table = (fingerprints.select(F.explode(_segments(F.col("fingerprint"))).alias("segment"), "node", F.col("fingerprint").alias("found"))
             .withColumn("place", place).where(F.col("place") <= crowded + 1)
             .select("segment", F.col("node").alias("other"), "found", (F.col("place") > crowded).alias("crowded")))
    lookups = fingerprints.select("node", "fingerprint", F.explode(_segments(F.col("fingerprint"), SEGMENT_BITS)).alias("segment"))
    # Spark takes the lookups for as small as the fingerprints alone and would send them all through the driver.
    met = reliable_checkpoint(fingerprints.sparkSession, lookups.join(table.hint("merge"), "segment").where(
        F.col("crowded") | ((F.col("node") != F.col("other")) & _close("fingerprint", "found"))).select("node", "fingerprint", "other", "crowded"))
    links = met.where(~F.col("crowded")).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    return links.union(_crowd_links(met.where("crowded").select("node", "fingerprint").distinct())).distinct()


def _crowd_links(fingerprints: DataFrame) -> DataFrame:
    """Links between fingerprints that looked up crowded entries.

    Two of them that are close have a value between them that is at most one
    bit away from either, over both segments. Each is entered under all 65 such
    values and linked to the smallest node there. No value is that near to more
    than 65 fingerprints, however many near copies there are.
    """
    entered = fingerprints.select("node", "fingerprint", F.explode(_ball(F.col("fingerprint"), 64)).alias("value"))
    first = F.col("members")[0]
    return (entered.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("node", "fingerprint"))).alias("members"))
            .where(F.size("members") > 1)
            .select(first.alias("first"), F.explode("members").alias("other"))
            .where((F.col("first.node") != F.col("other.node")) & _close("first.fingerprint", "other.fingerprint"))
            .select(F.col("first.node").alias("a"), F.col("other.node").alias("b")))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group of each document: ``doc_id``, ``fingerprint`` (hexadecimal), ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most two differing bits. A null text counts as empty; rows without a
    doc_id are left out; rows that share a doc_id are all returned, each with
    the group of its own text.
    """
    spark = documents.sparkSession
    prints = reliable_checkpoint(spark, documents.where("doc_id is not null").select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes))
    classes = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the smallest doc_id.

    Rows that share a doc_id count as one document. It goes if any of its texts
    is close to an earlier document; otherwise one row stays, chosen by the hash
    of its text. Rows without a doc_id are only compared for equal texts, of
    which one stays.
    """
    spark = documents.sparkSession
    columns = [F.col(f"`{c}`") for c in documents.columns]
    # Few ids are of interest here, so that nearly all rows are passed on from where they are read.
    marked = reliable_checkpoint(spark, near_duplicates(documents, shingle_words).groupBy("doc_id").agg(
        (F.min("component_id") < F.col("doc_id")).alias("gone"), F.count("*").alias("rows")).where("gone or rows > 1"))
    alone = documents.where("doc_id is not null").join(marked, "doc_id", "left_anti").select(*columns)
    repeated = documents.join(marked.where("not gone"), "doc_id", "left_semi").select(*columns).union(documents.where("doc_id is null"))
    order = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("digest"))).orderBy("digest")
    first = (repeated.select(F.struct(*columns).alias("row"), "doc_id", F.xxhash64("text").alias("digest"))
             .withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*"))
    return alone.union(first)
