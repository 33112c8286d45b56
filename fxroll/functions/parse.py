"""Validation and parsing of raw JSON trade lines, built as Spark SQL expressions.

Every line yields exactly one output row: either an accepted trade with its
eight fields or a rejection with the first failing reason. Everything runs as
built-in JVM expressions; no Python touches a row.

Rules, checked in this order:

* ``malformed``: not exactly one JSON object. White space around the object is
  allowed; single quotes, ``NaN``, arrays, bare values and trailing text are not.
* ``missing_field``: userId, a key field or timePlaced is absent or null.
* ``empty_key``: a key field is exactly ``""`` (spaces are not empty).
* ``bad_amount``: amountSell, amountBuy or rate is present, not null and not a
  JSON number.
* ``bad_time``: timePlaced is not a string ``D-M-Y h:m:s`` naming a real UTC time.

Text fields keep their decoded value untouched; a non-string value becomes its
JSON text. Absent or null measures become 0.0.

Two paths keep the common case cheap. Every line is parsed once with a strict,
typed ``from_json`` (measures typed as numbers, so a quoted amount fails the
record). Only lines that fail it are parsed again into a VARIANT, whose value
types give the exact reason. The check that nothing follows the object wraps
the line in an array and counts its elements.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from fxroll.functions.numbers import as_written
from fxroll.functions.timeparse import sql_string, time_from_parts_sql, time_parts_sql
from fxroll.schema import KEY, MEASURES, TEXT_FIELDS, TRADE_FIELDS

# An object must be the first thing after optional JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"

# An object with no brace inside it, alone on the line.
_PLAIN_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*$"

_CORRUPT = "_corrupt"

# Strict JSON: no single quotes, no NaN/Infinity tokens, no comments, no leading zeros.
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
}


def _typed_schema(legacy: bool) -> str:
    measure = {m: ("STRING" if legacy and m == "amountSell" else "DOUBLE") for m in MEASURES}
    fields = [f"{f} STRING" for f in TEXT_FIELDS] + [f"{m} {measure[m]}" for m in MEASURES]
    return ", ".join(fields + ["timePlaced STRING", f"{_CORRUPT} STRING"])


def _vfield(name: str) -> str:
    return f"variant_get(_v, '$.{name}')"


def _v_given(name: str) -> str:
    f = _vfield(name)
    return f"({f} IS NOT NULL AND NOT is_variant_null({f}))"


def _v_kind(name: str) -> str:
    return f"schema_of_variant({_vfield(name)})"


def _v_is_number(name: str) -> str:
    k = _v_kind(name)
    return f"({k} IN ('BIGINT', 'DOUBLE') OR {k} LIKE 'DECIMAL(%')"


def _v_text(name: str) -> str:
    f = _vfield(name)
    return f"CASE WHEN schema_of_variant({f}) = 'STRING' THEN variant_get({f}, '$', 'string') ELSE to_json({f}) END"


def _once(*exprs: str) -> str:
    """A single-row generator computing ``exprs`` exactly once per row.

    Catalyst does not inline through a generator, so an expensive expression
    is never copied into later filters or projections.
    """
    return f"inline(array(struct({', '.join(exprs)})))"


@lru_cache(maxsize=None)
def _stages(value_col: str, legacy: bool) -> tuple[str, str, str, str, str]:
    """The SQL of the four validation stages and of the final verdict."""
    v = f"`{value_col}`"
    options = "map(" + ", ".join(f"{sql_string(k)}, {sql_string(o)}" for k, o in _STRICT.items()) + ")"
    # A line whose only braces are the first and the last character (around
    # white space) cannot carry a second value after its object; only other
    # lines pay for the array-wrapping check.
    one_object = (
        f"coalesce({v} RLIKE {sql_string(_OBJECT_START)}, false) AND "
        f"(coalesce({v} RLIKE {sql_string(_PLAIN_OBJECT)}, false) "
        f"OR coalesce(json_array_length(concat('[', {v}, ',0]')) = 2, false))"
    )
    stage1 = _once(f"from_json({v}, {sql_string(_typed_schema(legacy))}, {options}) AS _f", f"{one_object} AS _one")
    failed = f"(_f IS NULL OR _f.{_CORRUPT} IS NOT NULL)"
    slow = "true" if legacy else failed
    stage2 = _once(f"{failed} AS _failed", f"CASE WHEN {slow} THEN try_parse_json({v}) END AS _v")

    def given(name: str) -> str:
        return f"CASE WHEN _failed THEN {_v_given(name)} ELSE _f.{name} IS NOT NULL END"

    def text(name: str) -> str:
        return f"CASE WHEN _failed THEN {_v_text(name)} ELSE _f.{name} END"

    def number_ok(name: str) -> str:
        return f"CASE WHEN _failed THEN (NOT {_v_given(name)} OR {_v_is_number(name)}) ELSE true END"

    time_text = (
        f"CASE WHEN _failed THEN CASE WHEN {_v_kind('timePlaced')} = 'STRING' "
        f"THEN variant_get({_vfield('timePlaced')}, '$', 'string') END ELSE _f.timePlaced END"
    )
    if legacy:
        # Integers beyond 64 bits are decimals or doubles in a VARIANT; their text tells them apart.
        sell = (
            f"CASE WHEN {_v_kind('amountSell')} = 'BIGINT' THEN try_variant_get(_v, '$.amountSell', 'double') "
            f"WHEN {_v_is_number('amountSell')} AND _f.amountSell RLIKE '^-?[0-9]+$' THEN try_cast(_f.amountSell AS DOUBLE) END"
        )
    else:
        sell = "_f.amountSell"
    checked = ["amountBuy", "rate"] if legacy else MEASURES
    # Each field's facts are computed once, in small expressions, before the
    # rules combine them; one large nested expression would not compile well.
    facts = _once(
        "(NOT _one OR (_failed AND _v IS NULL)) AS _malformed",
        *[f"{given(n)} AS _g_{n}" for n in TRADE_FIELDS],
        *[f"{text(n)} AS _t_{n}" for n in TEXT_FIELDS],
        *[f"{number_ok(n)} AS _n_{n}" for n in checked],
        f"{time_parts_sql(f'({time_text})')} AS _time_parts",
        f"coalesce({sell}, 0.0D) AS _amountSell",
        "coalesce(_f.amountBuy, 0.0D) AS _amountBuy",
        "coalesce(_f.rate, 0.0D) AS _rate",
    )
    timed = _once(f"{time_from_parts_sql('_time_parts')} AS _timePlaced")

    required = " AND ".join(f"_g_{n}" for n in ["userId", *KEY, "timePlaced"])
    empty_key = " OR ".join(f"_t_{k} = ''" for k in KEY)
    bad_amount = " OR ".join(f"NOT _n_{m}" for m in checked)
    reason = (
        "CASE WHEN _malformed THEN 'malformed' "
        f"WHEN NOT ({required}) THEN 'missing_field' "
        f"WHEN {empty_key} THEN 'empty_key' "
        f"WHEN {bad_amount} THEN 'bad_amount' "
        "WHEN _timePlaced IS NULL THEN 'bad_time' END"
    )
    return stage1, stage2, facts, timed, reason


def parse_lines(lines: DataFrame, value_col: str = "value", legacy_amount_sell: bool = False) -> DataFrame:
    """Parse each raw line of ``lines[value_col]``.

    Returns every input column plus ``accepted``, ``reason``, the eight trade
    fields (null when rejected) and ``sellGiven``, ``buyGiven``, ``rateGiven``
    (the measure was present and not null in the line).

    With ``legacy_amount_sell`` amountSell never rejects a line and keeps its
    value only when written as a JSON integer token, else 0.0.
    """
    cols = [f"`{c}`" for c in lines.columns]
    stage1, stage2, facts, timed, reason = _stages(value_col, legacy_amount_sell)
    fact_cols = (
        ["_malformed"]
        + [f"_g_{n}" for n in TRADE_FIELDS]
        + [f"_t_{n}" for n in TEXT_FIELDS]
        + [f"_n_{n}" for n in (["amountBuy", "rate"] if legacy_amount_sell else MEASURES)]
        + ["_time_parts", "_amountSell", "_amountBuy", "_rate"]
    )
    verdict = (
        lines.selectExpr(*cols, stage1)
        .selectExpr(*cols, "_f", "_one", stage2)
        .selectExpr(*cols, facts)
        .selectExpr(*cols, *fact_cols, timed)
        .selectExpr(*cols, *fact_cols, "_timePlaced", f"{reason} AS reason")
    )
    out = [*cols, "reason IS NULL AS accepted", "reason"]
    out += [f"CASE WHEN reason IS NULL THEN {as_written(f'`{value_col}`', n, f'_t_{n}')} END AS {n}" for n in TEXT_FIELDS]
    out += [f"CASE WHEN reason IS NULL THEN _{m} END AS {m}" for m in MEASURES]
    out += ["CASE WHEN reason IS NULL THEN _timePlaced END AS timePlaced"]
    out += [
        "CASE WHEN reason IS NULL THEN _g_amountSell END AS sellGiven",
        "CASE WHEN reason IS NULL THEN _g_amountBuy END AS buyGiven",
        "CASE WHEN reason IS NULL THEN _g_rate END AS rateGiven",
    ]
    return verdict.selectExpr(*out)
