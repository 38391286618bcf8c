"""Repeatable uniform draws computed from a hash, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2 ** 32)


def uniform_draw(seed: int, key: Column, index: Column) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(seed:key:index).

    The same seed, key and index always give the same draw, wherever and
    however often the row is computed, so retried tasks reproduce results.
    """
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), index.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(_TWO_POW_32)
