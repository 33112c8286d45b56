"""Property test: the Spark parser agrees with the plain-Python rules on generated lines.

The generated lines are made up for the test: trade-like objects whose field
values, spacing, key order and trailing text are drawn at random.
"""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from fxroll.functions.parse import parse_lines

FIELDS = ["userId", "currencyFrom", "currencyTo", "amountSell", "amountBuy", "rate", "timePlaced", "originatingCountry"]

texts = st.one_of(
    st.sampled_from(["EUR", "GBP", "", " ", "fr", "É", "u1", "880417"]),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=6),
)
numbers = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: repr(x)),
    st.sampled_from(["1000.0", "912.24", "1e3", "-0.5", "0"]),
)
times = st.one_of(
    st.sampled_from(["04-MAY-26 10:00:00", "4-may-26 9:5:3", "04-05-2026 10:00:00", "31-FEB-26 10:00:00",
                     "04-MAY-26 24:00:00", "04-MAY-26 10:60:00", "2026-05-04T10:00:00Z", "", "04-MAY-26  10:00:00"]),
    st.builds(lambda d, m, y, h, mi, s: f"{d}-{m}-{y} {h}:{mi}:{s}",
              st.integers(0, 32), st.sampled_from(["1", "12", "13", "JAN", "Feb", "xyz"]),
              st.sampled_from(["26", "2026", "6"]), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
)


def value_for(name):
    if name in ("amountSell", "amountBuy", "rate"):
        return st.one_of(numbers, texts.map(json.dumps), st.just("null"), st.just("true"))
    if name == "timePlaced":
        return st.one_of(times.map(json.dumps), numbers, st.just("null"))
    return st.one_of(texts.map(json.dumps), numbers, st.just("null"))


@st.composite
def lines(draw):
    present = draw(st.lists(st.sampled_from(FIELDS), unique=True, min_size=4, max_size=8))
    if draw(st.booleans()):
        present = [f for f in FIELDS if f in present]
    sep = draw(st.sampled_from([",", ", ", " ,"]))
    colon = draw(st.sampled_from([":", ": ", " : "]))
    body = sep.join(f'"{f}"{colon}{draw(value_for(f))}' for f in present)
    text = "{" + body + "}"
    wrap = draw(st.sampled_from(["", " ", "\t", "x", "}", "]", ",1", "{}"]))
    if draw(st.booleans()):
        text = draw(st.sampled_from(["", " ", "\n"])) + text + wrap
    return text


@settings(max_examples=5, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large, HealthCheck.large_base_example])
@given(st.lists(lines(), min_size=40, max_size=40))
def test_parser_agrees_with_plain_rules(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "line_id long, value string")
    for row in parse_lines(df).collect():
        reason, fields = bf.parse_line(row.value)
        assert row.reason == reason, row.value
        if fields:
            assert row.amountSell == float(fields["amountSell"]) and row.rate == float(fields["rate"]), row.value
            assert (row.userId, row.currencyFrom) == (fields["userId"], fields["currencyFrom"]), row.value
