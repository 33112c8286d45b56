"""Turnover, correction candidates, random load lines and the whole flow against plain Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxroll.functions.parse import parse_lines
from fxroll.operators import loadgen
from fxroll.operators.rollup import exact_sum, total
from fxroll.plans import queries as q
from fxroll.sources.tables import read_table
from fxroll.streaming.full_flow import judge_documents, run_full_flow

CUTOFF = dt.datetime(2026, 5, 5, 12)
FIVE = dt.timedelta(minutes=5)


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def accepted(spark, tables, name):
    return parse_lines(read_table(spark, tables, name)).filter("accepted").collect()


def window(t):
    return t - dt.timedelta(minutes=t.minute % 5, seconds=t.second, microseconds=t.microsecond)


def test_country_turnover(spark, tables):
    trades = {r.line_id: r for r in accepted(spark, tables, "trade_feed")}.values()
    euro = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for t in trades:
        if t.currencyTo == "EUR" and t.amountSell > 0 and t.amountBuy > 0:
            euro[t.timePlaced.date(), t.currencyFrom][0] += Decimal(repr(t.amountBuy))
            euro[t.timePlaced.date(), t.currencyFrom][1] += Decimal(repr(t.amountSell))
    want = defaultdict(lambda: [0, 0, None])
    for t in trades:
        day = t.timePlaced.date()
        row = want[day, t.originatingCountry]
        row[0] += 1
        if t.currencyFrom == "EUR":
            rate = Decimal(1)
        elif (day, t.currencyFrom) in euro:
            bought, sold = euro[day, t.currencyFrom]
            rate = bought / sold
        else:
            row[1] += 1
            continue
        row[2] = (row[2] or 0) + Decimal(repr(t.amountSell)) * rate
    found = {(r.day, r.originatingCountry): r for r in q.country_turnover(spark, tables).collect()}
    assert found.keys() == want.keys()
    for key, (n, unvalued, turnover) in want.items():
        r = found[key]
        assert (r.tradeCount, r.unvalued) == (n, unvalued)
        assert r.turnoverEur is None if turnover is None else r.turnoverEur == pytest.approx(float(turnover), rel=1e-9)


def test_correction_candidates(spark, tables):
    served, late = Counter(), defaultdict(set)
    for r in accepted(spark, tables, "trade_archive"):
        day, hour = r.file_path.split("dt=")[1][:10], int(r.file_path.split("hr=")[1][:2])
        if dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour) < CUTOFF:
            served[window(r.timePlaced)] += 1
    for r in accepted(spark, tables, "trade_feed"):
        if r.received_at >= CUTOFF:
            late[window(r.timePlaced)].add(r.line_id)
    want = {(w, served[w], len(ids)) for w, ids in late.items() if w + FIVE <= CUTOFF and 100 * len(ids) > served[w]}
    assert {tuple(r) for r in q.correction_candidates(spark, tables).collect()} == want and want


def test_batch_results_verify_against_their_own_file(spark, small):
    fields = ["userId", "originatingCountry", "currencyFrom", "currencyTo", "amountSell", "amountBuy", "rate", "timePlaced", "timestamp"]

    def text(v):
        return v if v is None else str(v)

    actual = Counter(tuple(text(r[f]) for f in fields) for r in read_table(spark, small, "stream_docs").collect() if r.index_name == "fx_batch_results")
    lines = [json.loads(r.value, parse_int=str, parse_float=str) for r in read_table(spark, small, "expected_batch_docs").collect()]
    expected = Counter(tuple(line.get(f) for f in fields) for line in lines)
    r = q.verify_batch_results(spark, small).first()
    assert (r.actualCount, r.expectedCount) == (actual.total(), expected.total())
    assert (r.missing, r.unexpected) == ((expected - actual).total(), (actual - expected).total())
    assert r.matchingPairs == sum(n * expected[d] for d, n in actual.items()) and r.passed == (actual == expected)


PLAN = "plan_id long, template string, start_time timestamp, end_time timestamp, copies_per_second int, skip_zero boolean"


def plans_of(spark, *rows):
    """Load plans made up for the test; their templates are lines of the trade format."""
    template = json.dumps({"userId": "1", "currencyFrom": "EUR", "currencyTo": "GBP", "amountSell": 10, "amountBuy": 7.5, "rate": 0.75,
                           "timePlaced": "01-JAN-26 00:00:00", "originatingCountry": "FR"})
    return spark.createDataFrame([(i, template, start, end, copies, False) for i, (start, end, copies) in enumerate(rows)], PLAN)


def test_random_lines(spark, small):
    start = dt.datetime(2026, 5, 4, 23, 59)
    plans = plans_of(spark, (start, start + dt.timedelta(seconds=99), 300), (start, start - FIVE, 5), (start, start, 0))
    trades = parse_lines(read_table(spark, small, "trade_feed")).filter("accepted")
    lines = loadgen.random_lines(plans, trades).cache()
    copies = loadgen.expand_trades(plans)
    assert lines.count() == 30_000 and lines.select(copies.columns[:3]).exceptAll(copies.select(copies.columns[:3])).isEmpty()
    parsed = parse_lines(lines)
    assert parsed.filter("NOT accepted OR timePlaced <> second").isEmpty()
    keys = ["originatingCountry", "currencyFrom", "currencyTo"]
    share, want = ({tuple(r)[:3]: r["count"] / n for r in df.groupBy(keys).count().collect()} for df, n in ((parsed, 30_000), (trades, trades.count())))
    assert all(abs(share.get(k, 0) - s) < 0.02 for k, s in want.items()) and share.keys() <= want.keys()
    again = loadgen.random_lines(plans.repartition(3), trades.repartition(50))
    assert again.exceptAll(lines).isEmpty() and not loadgen.random_lines(plans, trades, seed=1).exceptAll(lines).isEmpty()
    assert loadgen.random_lines(plans, trades.limit(0)).isEmpty()


def test_random_lines_change_only_the_time(spark):
    at = dt.datetime(2026, 5, 4, 1, 2, 3)
    line = '{"note":"a \\"timePlaced\\": \\"x\\" ", "timePlaced" :  "4-5-26 1:1:1","userId":"é"}'
    trades = spark.createDataFrame([(1, at, line)], "line_id long, received_at timestamp, value string")
    made = loadgen.random_lines(plans_of(spark, (at, at, 2)), trades).collect()
    assert [r.value for r in made] == [line.replace("4-5-26 1:1:1", "04-MAY-26 01:02:03")] * 2


def test_full_flow(spark, scratch_dir):
    start = dt.datetime(2026, 5, 4, 10, 4, 58)
    plans = plans_of(spark, (start, start + dt.timedelta(seconds=3), 20), (start, start - FIVE, 9))
    for run in "ab":
        report, speed = run_full_flow(spark, plans, f"{scratch_dir}/store", f"{scratch_dir}/{run}")
        rows = {r.index_name: tuple(r)[1:] for r in report.collect()}
        assert rows == {"fx_stream_results": (4, 3.0, 800.0, 600.0, True), "fx_batch_results": (2, 1.5, 800.0, 600.0, True)} and speed > 0
    from fxroll.sources.store import read_store

    docs, lines = read_store(spark, f"{scratch_dir}/store"), parse_lines(loadgen.expand_trades(plans)).filter("accepted")
    damaged = docs.filter("index_name = 'fx_batch_results' OR timestamp % 60000 <> 59000")
    assert {r.index_name: r.passed for r in judge_documents(damaged, lines).collect()} == {"fx_stream_results": False, "fx_batch_results": True}
    assert [r.passed for r in judge_documents(docs.limit(0), lines).collect()] == [False, False]
    none = judge_documents(docs.limit(0), lines.limit(0)).collect()
    assert {tuple(r)[1:] for r in none} == {(0, None, None, None, True)}


def test_totals_are_rounded_once(spark):
    sums = {(0.1, 1e-13): 0.1000000000001, (1e16, 0.5, 2.5): 10000000000000003.0, (0.1, 0.2): 0.3, (1e300, 1.0): 1e300, (1e15, 1e-20): 1e15}
    for values, want in sums.items():
        df = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v", "s")).select(total("s").alias("t"))
        assert df.first().t == want, values
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v", "s")).select(total("s").alias("t")).first().t is None
