"""Parsing of the trade time ``timePlaced`` and zone-independent time buckets.

Accepted form: ``D-M-Y h:m:s`` where day, hour, minute and second have one or
two digits, the month is one or two digits or a three-letter English month
name in any letter case, and the year has two digits (meaning 20YY) or four.
The result must name a real UTC instant: 31-FEB or hour 25 are rejected.
The result does not depend on the session time zone.

The parsing is written as SQL text so a whole validation stage is sent to
Spark in one call and parsed by Spark's SQL parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]{3})-([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# English three-letter month abbreviations, January to December.
MONTH_NAMES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def sql_string(text: str) -> str:
    """A SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def time_parts_sql(text: str) -> str:
    """SQL for the six fields of a well-formed ``timePlaced`` text (an array), else null."""
    return f"CASE WHEN {text} RLIKE {sql_string(_TIME_PATTERN)} THEN split({text}, '[- :]') END"


def time_from_parts_sql(parts: str) -> str:
    """SQL for the TIMESTAMP named by :func:`time_parts_sql`; null unless a real UTC time."""
    months = ", ".join(f"'{name}', {i + 1}" for i, name in enumerate(MONTH_NAMES))
    month = (
        f"CASE WHEN {parts}[1] RLIKE '^[0-9]+$' THEN CAST({parts}[1] AS INT) "
        f"ELSE element_at(map({months}), upper({parts}[1])) END"
    )
    year = f"CASE WHEN length({parts}[2]) = 2 THEN CAST({parts}[2] AS INT) + 2000 ELSE CAST({parts}[2] AS INT) END"
    hour, minute, second = (f"CAST({parts}[{i}] AS INT)" for i in (3, 4, 5))
    return (
        f"CASE WHEN {hour} < 24 AND {minute} < 60 AND {second} < 60 THEN "
        f"try_make_timestamp({year}, {month}, CAST({parts}[0] AS INT), {hour}, {minute}, {second}, 'UTC') END"
    )


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP."""
    return F.unix_millis(ts)


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``; zone independent."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
