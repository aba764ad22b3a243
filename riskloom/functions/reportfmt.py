"""Formatting for report text: identifiers, fixed decimals, thousands separators, JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefixed_id(prefix: str, n: str | Column, width: int = 3) -> Column:
    """``prefix`` + zero-padded number (``TXN_007``); wider numbers keep all their digits."""
    return F.format_string(f"{prefix}%0{width}d", _col(n))


def money(x: str | Column, decimals: int = 2) -> Column:
    """Thousands separators and fixed decimals (``1,234.50``)."""
    return F.format_number(_col(x).cast("double"), decimals)


def percent(x: str | Column, decimals: int = 1) -> Column:
    return F.format_string(f"%.{decimals}f%%", _col(x).cast("double"))


def padded(text: str | Column, width: int = 10) -> Column:
    """Left-aligned text padded with spaces to ``width`` (longer text is kept whole)."""
    t = _col(text)
    return F.when(F.length(t) >= width, t).otherwise(F.rpad(t, width, " "))


def to_json_record(*cols: str) -> Column:
    """A record serialised as JSON text; ``from_json_record`` reads it back."""
    return F.to_json(F.struct(*cols))


def from_json_record(text: str | Column, schema: str) -> Column:
    return F.from_json(_col(text), schema)
