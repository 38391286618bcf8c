"""Product keys built from free-text names and specifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a slug; every other run becomes one underscore.
_OUTSIDE_SLUG = "[^a-z0-9]+"


def slug(col: Column) -> Column:
    """Lower-case, turn each run outside ``[a-z0-9]`` into ``_``, trim edge ``_``.

    A null becomes the text ``nan`` first, so a missing part still yields a key.
    Non-ASCII letters and symbols count as outside the kept set.
    """
    text = F.coalesce(col.cast("string"), F.lit("nan"))
    return F.btrim(F.regexp_replace(F.lower(text), _OUTSIDE_SLUG, "_"), F.lit("_"))


def product_key(name: Column, specification: Column) -> Column:
    """``slug(name) + '__' + slug(specification)``.

    Spelling variants of one product (case, spaces, punctuation) share a key;
    genuinely different pairs may also collide, and are kept together.
    """
    return F.concat(slug(name), F.lit("__"), slug(specification))
