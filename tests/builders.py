"""Small invoice-line tables built row by row for the tests.

All rows here are made up for the tests; names, prices and dates are invented.
"""

from __future__ import annotations

import datetime as dt

from pricelens.functions.calendar import season_of_month
from pricelens.sources import schemas

_DEFAULTS = {
    "invoice_id": 1, "customer_type": "Retail", "brand": "Acme", "product_name": "PVC Pipe",
    "product_category": "Pipe", "specification": "1 inch", "quantity": 1, "mrp": 10.0,
    "selling_price": 10.0, "unit_cost": 8.0, "discount_pct": 0.0,
}

_SEASONS = {1: "Winter", 2: "Pre-Monsoon", 3: "Pre-Monsoon", 4: "Pre-Monsoon", 5: "Pre-Monsoon",
            6: "Monsoon", 7: "Monsoon", 8: "Monsoon", 9: "Monsoon", 10: "Post-Monsoon",
            11: "Post-Monsoon", 12: "Winter"}


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def line(**values) -> dict:
    """One consistent invoice line; any column can be overridden."""
    row = dict(_DEFAULTS)
    row.update(values)
    day = as_date(row.pop("invoice_date", "2024-01-02"))
    row["invoice_date"] = day
    row.setdefault("year", day.year)
    row.setdefault("month", day.month)
    row.setdefault("season", _SEASONS[day.month])
    if "revenue" not in values and row["selling_price"] is not None:
        row["revenue"] = row["quantity"] * row["selling_price"]
    if "profit" not in values and row["unit_cost"] is not None and row["selling_price"] is not None:
        row["profit"] = row["quantity"] * (row["selling_price"] - row["unit_cost"])
    row.setdefault("revenue", None)
    row.setdefault("profit", None)
    row.setdefault("loaded_at", dt.datetime.combine(day, dt.time(12, 0)))
    return row


def lines_df(spark, rows: list[dict]):
    fields = schemas.INVOICE_LINES.fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.INVOICE_LINES)


__all__ = ["line", "lines_df", "as_date", "season_of_month"]
