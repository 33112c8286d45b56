"""Plain-Python versions of the trade rules, used only to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import math
import json
import re
from decimal import Decimal

KEY = ("originatingCountry", "currencyFrom", "currencyTo")
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
_TIME = re.compile(r"([0-9]{1,2})-([0-9]{1,2}|[A-Za-z]{3})-([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


class Written(Decimal):
    """A number that keeps the characters it was written with."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _reject_constant(token):
    raise ValueError(token)


def _strict_object(text):
    """The decoded object when ``text`` is exactly one JSON object (white space around allowed)."""
    if text is None:
        return None
    stripped = text.strip(" \t\r\n")
    if not stripped.startswith("{"):
        return None
    try:
        return json.loads(stripped, parse_constant=_reject_constant, parse_float=Written, parse_int=int)
    except (ValueError, RecursionError):
        return None


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = _TIME.fullmatch(text)
    if not m:
        return None
    d, mo, y, h, mi, s = m.groups()
    month = int(mo) if mo.isdigit() else (MONTHS.index(mo.upper()) + 1 if mo.upper() in MONTHS else None)
    year = int(y) + 2000 if len(y) == 2 else int(y)
    if month is None:
        return None
    try:
        return dt.datetime(year, month, int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _text(v):
    """A field's text: strings as decoded, numbers as written."""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Written):
        return v.text
    return json.dumps(v, separators=(",", ":"), default=lambda d: java_double(float(d)))


def _is_number(v):
    return isinstance(v, (int, Decimal, float)) and not isinstance(v, bool)


def parse_line(text, legacy=False):
    """(reason or None, fields dict or None) for one raw line."""
    obj = _strict_object(text)
    if not isinstance(obj, dict):
        return "malformed", None
    for f in ("userId",) + KEY + ("timePlaced",):
        if obj.get(f) is None:
            return "missing_field", None
    if any(_text(obj[k]) == "" for k in KEY):
        return "empty_key", None
    for m in (("amountBuy", "rate") if legacy else ("amountSell", "amountBuy", "rate")):
        if obj.get(m) is not None and not _is_number(obj[m]):
            return "bad_amount", None
    placed = parse_time(obj["timePlaced"])
    if placed is None:
        return "bad_time", None
    fields = {f: _text(obj[f]) for f in ("userId",) + KEY}
    for m in ("amountSell", "amountBuy", "rate"):
        v = obj.get(m)
        fields[m] = Decimal(str(v)) if _is_number(v) else Decimal(0)
    if legacy:
        v = obj.get("amountSell")
        fields["amountSell"] = Decimal(v) if isinstance(v, int) and not isinstance(v, bool) else Decimal(0)
    fields["timePlaced"] = placed
    fields["given"] = {m: obj.get(m) is not None for m in ("amountSell", "amountBuy", "rate")}
    return None, fields


def accepted_rows(rows, legacy=False, order=("line_id",)):
    """Accepted trades of raw rows (dicts holding ``value``), with the row's other columns."""
    out = []
    for r in rows:
        reason, fields = parse_line(r["value"], legacy)
        if reason is None:
            out.append({**{k: v for k, v in r.items() if k != "value"}, **fields})
    return out


def pairwise(rates):
    r = rates[0]
    for x in rates[1:]:
        r = (r + x) / 2
    return r


def group(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    return groups


def figures(members):
    n = len(members)
    rate_sum = sum(m["rate"] for m in members)
    return {
        "tradeCount": n,
        "amountSell": float(sum(m["amountSell"] for m in members)),
        "amountBuy": float(sum(m["amountBuy"] for m in members)),
        "rateSum": float(rate_sum),
        "meanRate": float(rate_sum) / n,
    }


def floor_time(t, seconds):
    epoch = int(t.timestamp())
    return dt.datetime.fromtimestamp(epoch - epoch % seconds, tz=dt.timezone.utc)


def java_double(x):
    """A double as Java's Double.toString writes it."""
    x = float(x)
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if "." in s or "e" in s else s + ".0"
    mantissa, exp = f"{x:.17e}".split("e")
    digits = repr(x).replace("-", "").replace(".", "").lstrip("0")
    digits = digits.split("e")[0].rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    head, tail = digits[0], digits[1:] or "0"
    return f"{sign}{head}.{tail}E{int(exp)}"
