"""Line validation: made-up edge cases, a row-by-row brute-force check and plan shape."""

import datetime as dt

import pytest

import bruteforce as bf
from fxroll.functions.parse import parse_lines
from fxroll.sources.tables import read_table

UTC = dt.timezone.utc

# A made-up trade line in the feed's format; each case below changes one thing.
BASE = {
    "userId": '"880417"',
    "currencyFrom": '"EUR"',
    "currencyTo": '"GBP"',
    "amountSell": "2400",
    "amountBuy": "912.24",
    "rate": "0.3801",
    "timePlaced": '"09-SEP-21 16:05:38"',
    "originatingCountry": '"FR"',
}


def line(**changes):
    fields = dict(BASE)
    fields.update(changes)
    return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items() if v is not None) + "}"


CASES = [
    (line(), None),
    (line(extra='"x"'), None),
    (line(amountSell="1000.0"), None),
    (line(amountSell='"1000"'), "bad_amount"),
    (line(amountSell="-5"), None),
    (line(amountBuy="747", rate="1"), None),
    (line(amountBuy="null"), None),
    (line(rate=None), None),
    (line(userId="null"), "missing_field"),
    (line(timePlaced=None), "missing_field"),
    (line(userId='""'), None),
    (line(userId="880417"), None),
    (line(currencyFrom='""'), "empty_key"),
    (line(currencyTo='" "'), None),
    (line(originatingCountry='"fr"'), None),
    (line(timePlaced='"09-09-21 16:05:38"'), None),
    (line(timePlaced='"9-SEP-21 1:2:3"'), None),
    (line(timePlaced='"09-SEP-2021 16:05:38"'), None),
    (line(timePlaced='"09-Sep-21 16:05:38"'), None),
    (line(timePlaced='"31-FEB-21 16:05:38"'), "bad_time"),
    (line(timePlaced='"09-SEP-21 25:00:00"'), "bad_time"),
    (line(timePlaced='"09-SEP-21 16:05:60"'), "bad_time"),
    (line(timePlaced='""'), "bad_time"),
    (line(timePlaced="1631203538000"), "bad_time"),
    (line(timePlaced='"2021-09-09T16:05:38Z"'), "bad_time"),
    ("", "malformed"),
    ("null", "malformed"),
    ('{"userId":"1","currencyFrom"', "malformed"),
    (line().replace('"', "'"), "malformed"),
    (line(rate="NaN"), "malformed"),
    ("[" + line() + "]", "malformed"),
    ("42", "malformed"),
    (line() + " trailing", "malformed"),
    (line() + "}", "malformed"),
    ("  " + line() + " \t", None),
    (line(currencyFrom='"\\u00e9UR"'), None),
    (line(amountSell="1e3"), None),
    (line(amountSell="true"), "bad_amount"),
    (line(currencyTo="null", amountSell='"x"'), "missing_field"),
    (line(currencyTo='""', amountSell='"x"'), "empty_key"),
    (line(amountSell='"x"', timePlaced='"bad"'), "bad_amount"),
    (line(timePlaced='"09-SEP-21 16:05:38\\n"'), "bad_time"),
]


@pytest.fixture(scope="module")
def parsed_cases(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    return {r.line_id: r for r in parse_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(parsed_cases, i):
    text, reason = CASES[i]
    row = parsed_cases[i]
    assert row.reason == reason, text
    assert row.accepted == (reason is None)
    assert bf.parse_line(text)[0] == reason


def test_accepted_fields(parsed_cases):
    row = parsed_cases[0]
    assert (row.userId, row.currencyFrom, row.currencyTo, row.originatingCountry) == ("880417", "EUR", "GBP", "FR")
    assert (row.amountSell, row.amountBuy, row.rate) == (2400.0, 912.24, 0.3801)
    assert row.timePlaced.replace(tzinfo=UTC) == dt.datetime(2021, 9, 9, 16, 5, 38, tzinfo=UTC)
    assert parsed_cases[7].rate == 0.0
    assert parsed_cases[11].userId == "880417"
    assert parsed_cases[13].currencyTo == " "
    assert parsed_cases[35].currencyFrom == "éUR"


def test_rejected_rows_have_no_fields(parsed_cases):
    for i, (_, reason) in enumerate(CASES):
        if reason:
            assert parsed_cases[i].userId is None and parsed_cases[i].amountSell is None


def test_legacy_amount_sell_keeps_integer_tokens_only(spark):
    values = ["1000", "1000.0", "10.5", '"1000"', "null", "-5", "10000000000000000000", "1e3", "1" + "0" * 40]
    rows = [(i, line(amountSell=v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = {r.line_id: r.amountSell for r in parse_lines(df, legacy_amount_sell=True).collect()}
    assert got == {0: 1000.0, 1: 0.0, 2: 0.0, 3: 0.0, 4: 0.0, 5: -5.0, 6: 1e19, 7: 0.0, 8: 1e40}


@pytest.mark.parametrize("folder", ["odd", "small"])
@pytest.mark.parametrize("legacy", [False, True])
def test_matches_bruteforce_row_by_row(spark, request, folder, legacy):
    feed = read_table(spark, request.getfixturevalue(folder), "trade_feed")
    for r in parse_lines(feed, legacy_amount_sell=legacy).collect():
        reason, fields = bf.parse_line(r.value, legacy)
        assert r.reason == reason, r.value
        if fields:
            for k in ("userId",) + bf.KEY:
                assert r[k] == fields[k]
            for m in ("amountSell", "amountBuy", "rate"):
                assert r[m] == float(fields[m])
            assert r.timePlaced.replace(tzinfo=UTC) == fields["timePlaced"]


def test_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1, line())], "line_id long, value string")
    before = parse_lines(df).first().timePlaced
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        millis = parse_lines(df).selectExpr("unix_millis(timePlaced) AS m").first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert millis == 1631203538000
    assert before.replace(tzinfo=UTC).timestamp() * 1000 == 1631203538000


def test_plan_parses_once_and_has_no_python(spark, small):
    feed = read_table(spark, small, "trade_feed")
    plan = parse_lines(feed).filter("accepted")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_numbers_in_text_fields_stay_as_written(spark):
    ids = ["12.50", "1e3", "7", '"12.50"']
    df = spark.createDataFrame([(i, line(userId=v)) for i, v in enumerate(ids)], "i int, value string")
    assert [r.userId for r in parse_lines(df).orderBy("i").collect()] == ["12.50", "1e3", "7", "12.50"]
