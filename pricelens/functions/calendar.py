"""Calendar expressions: seasons, week starts and derived date parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import config

# Spark's dayofweek numbers: 1 = Sunday ... 7 = Saturday.
_DAY_NUMBER = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}


def week_start(date: Column, week_end: str = config.WEEK_END_DAY) -> Column:
    """First day of the week that ends on ``week_end`` and contains ``date``.

    With the default Monday end, weeks run Tuesday to Monday, so this is the
    latest Tuesday on or before the date.
    """
    first_day = _DAY_NUMBER[week_end.upper()[:3]] % 7 + 1
    offset = F.pmod(F.dayofweek(date) - F.lit(first_day), F.lit(7))
    return F.date_sub(date, offset)


def season_of_month(month: Column) -> Column:
    """Season name for a month number, as the sales system labels lines."""
    expr = None
    for name, months in config.SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def add_calendar_columns(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add ``year``, ``month`` (bigint) and ``season`` derived from ``date_col``."""
    d = F.col(date_col)
    month = F.month(d).cast("long")
    return df.withColumns({
        f"{prefix}year": F.year(d).cast("long"),
        f"{prefix}month": month,
        f"{prefix}season": season_of_month(month),
    })
