"""Column expressions shared by the operators; all run inside the JVM."""

from pricelens.functions.calendar import (
    add_calendar_columns,
    season_of_month,
    week_start,
)
from pricelens.functions.numeric import exact_percent, round_half_even, safe_ratio
from pricelens.functions.text import product_key, slug
from pricelens.functions.draws import uniform_draw

__all__ = [
    "add_calendar_columns",
    "season_of_month",
    "week_start",
    "exact_percent",
    "round_half_even",
    "safe_ratio",
    "product_key",
    "slug",
    "uniform_draw",
]
