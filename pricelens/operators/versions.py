"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that versions are compared in first; equal parts are not looked at again.
PARTS = 1 << 14


def _part(key: str):
    return F.pmod(F.xxhash64(key), F.lit(PARTS))


def changed_parts(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Numbers of the parts of all keys in which the versions may differ: at most ``PARTS`` rows.

    Each part's rows are reduced to a count and two sums of hashes, without a
    shuffle of the rows themselves.
    """
    def digests(version: DataFrame) -> DataFrame:
        row = F.struct(*version.columns)
        return version.groupBy(_part(key).alias("part")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(row).cast("decimal(20,0)")).alias("first"),
            F.sum(F.xxhash64(F.lit(1), row).cast("decimal(20,0)")).alias("second"))

    return (digests(before).union(digests(after)).groupBy("part", "rows", "first", "second").agg(F.count(F.lit(1)).alias("versions"))
            .where("versions = 1").select("part").distinct())


def table_changes(before: DataFrame, after: DataFrame, key: str, amount: str) -> DataFrame:
    """Keys whose rows were ``added``, ``removed`` or ``changed``, with the number of rows and the summed ``amount`` of both versions.

    The versions are compared as multisets of whole rows, null equal to null:
    the order of rows does not matter, the number of copies does. Both must
    have the same columns. Rows are compared by two 64-bit hashes, so that only
    these, the key and the amount are shuffled.
    """
    parts = changed_parts(before, after, key)
    row = F.struct(*before.columns)

    def digests(version: DataFrame, side: int) -> DataFrame:
        return version.withColumn("part", _part(key)).join(parts, "part", "left_semi").select(
            key, F.lit(side).cast("long").alias("side"), F.col(amount).cast("decimal(18,2)").alias("money"),
            F.xxhash64(row).alias("first"), F.xxhash64(F.lit(1), row).alias("second"))

    # Halves of hashes add up to a long for any number of rows; the later version's are taken off again.
    halves = [half * F.col("side") for name in ("first", "second")
              for half in (F.shiftright(name, 32), F.col(name).bitwiseAND(F.lit((1 << 32) - 1)))]
    old, new = F.col("side") == 1, F.col("side") == -1
    totals = digests(before, 1).union(digests(after.select(*before.columns), -1)).groupBy(key).agg(
        F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"),
        F.sum(F.when(old, F.col("money"))).alias("before"), F.sum(F.when(new, F.col("money"))).alias("after"),
        *(F.sum(half).alias(f"half_{i}") for i, half in enumerate(halves)))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return totals.where("rows_before <> rows_after or half_0 <> 0 or half_1 <> 0 or half_2 <> 0 or half_3 <> 0").select(
        key, change.alias("change"), "rows_before", "rows_after",
        *(F.coalesce(F.col(side).cast("double"), F.lit(0.0)).alias(f"{amount}_{side}") for side in ("before", "after")))
