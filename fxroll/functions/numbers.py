"""Number rendering in the text forms the result documents use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double_text(c: Column) -> Column:
    """A double as Java renders it: ``6.0E7``, ``1000.0``, ``1.0E-4``.

    Spark's double-to-string cast follows Java's ``Double.toString``:
    scientific below 0.001 and from 10^7, otherwise at least one decimal.
    """
    return c.cast("double").cast("string")


def six_decimals(c: Column) -> Column:
    """Exactly six decimals, rounded half up from the double's shortest decimal form."""
    return F.format_string("%.6f", c.cast("double"))


def number_from_text(c: Column) -> Column:
    """A number read from stored text such as ``2411.4`` or ``6.0E7``; null when unreadable."""
    return c.try_cast("double")


def as_written(line: str, field: str, text: str) -> str:
    """SQL: the text of ``field``, with an unquoted number as it stands in the JSON ``line``.

    Spark's JSON reader renders fractions anew (``747.10`` as ``747.1``), so
    their characters are taken from the line.
    """
    token = rf"""regexp_extract({line}, r'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    rendered = f"{text} < ':' AND (contains({text}, '.') OR contains({text}, 'E'))"
    return f"CASE WHEN {rendered} AND try_cast({token} AS DOUBLE) = try_cast({text} AS DOUBLE) THEN {token} ELSE {text} END"
