"""The complete record of trades, positions, off-market trades and the load ramp against plain Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from bruteforce import KEY, accepted_rows, floor_time, parse_line
from pyspark.sql import functions as F

from fxroll.operators import ledger, market
from fxroll.operators.verify import VerificationFailed
from fxroll.plans import queries as q
from fxroll.sources.store import read_set
from fxroll.sources.tables import read_table
from fxroll.streaming import load_ramp

UTC = dt.timezone.utc


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def rows(spark, tables, name):
    return [r.asDict() for r in read_table(spark, tables, name).collect()]


def aware(t):
    return t.replace(tzinfo=UTC)


def copies(spark, tables):
    """Copies of each hour and text in feed and archive."""
    fed = {r["line_id"]: (floor_time(aware(r["received_at"]), 3600), r["value"]) for r in rows(spark, tables, "trade_feed")}
    kept = Counter()
    for r in rows(spark, tables, "trade_archive"):
        day, hour = r["file_path"].split("dt=")[1][:10], int(r["file_path"].split("hr=")[1][:2])
        kept[dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC), r["value"]] += 1
    return Counter(fed.values()), kept


def test_trade_ledger(spark, tables):
    fed, kept = copies(spark, tables)
    want = {}
    for hour, text in fed.keys() | kept.keys():
        f, a = fed[hour, text], kept[hour, text]
        reason, fields = parse_line(text)
        if reason is None:
            for n in range(1, max(f, a) + 1):
                source = "both" if n <= min(f, a) else "feed" if f > a else "archive"
                want[hour, text, n] = (source, fields["userId"], *[fields[k] for k in KEY], float(fields["amountSell"]), fields["timePlaced"])
    found = q.trade_ledger(spark, tables).collect()
    got = {(aware(r.hour_start), r.value, r.copy_no): (r.source, r.userId, *[r[k] for k in KEY], r.amountSell, aware(r.timePlaced)) for r in found}
    assert len(found) == len(got) and got == want and want


def test_ledger_of_a_frequent_line_is_replaced_whole(spark, scratch_dir):
    """A line sent more often than one row stands for; a rerun adds nothing, rejected lines are kept aside."""
    at = dt.datetime(2026, 5, 4, 10, 30)
    text = json.dumps({"userId": "1", "originatingCountry": "FR", "currencyFrom": "EUR", "currencyTo": "EUR", "amountSell": 0.1, "amountBuy": 0.3,
                       "rate": 3, "timePlaced": "04-MAY-26 10:00:00"})
    feed = spark.range(2500).select(F.col("id").alias("line_id"), F.lit(at).alias("received_at"), F.lit(text).alias("value"))
    feed = feed.union(spark.createDataFrame([(-1, at, "null"), (-1, at, "null")], feed.schema))
    archive = feed.limit(0).select(F.lit("a/dt=2026-05-04/hr=10/x").alias("file_path"), "value")
    archive = archive.union(spark.createDataFrame([("a/dt=2026-05-04/hr=10/x", text), ("a/dt=2026-05-04/hr=10/x", "null")], archive.schema))
    for _ in range(2):
        ledger.write_ledger(feed, archive, scratch_dir)
    trades = ledger.read_ledger(spark, scratch_dir)
    assert {r.source: r["count"] for r in trades.groupBy("source").count().collect()} == {"both": 1, "feed": 2499}
    assert trades.select("copy_no").distinct().count() == 2500
    assert [tuple(r)[1:] for r in ledger.read_table_version(spark, f"{scratch_dir}/quarantine").collect()] == [("null", 1, 1, "malformed")]
    assert [tuple(r)[1:] for r in ledger.currency_positions(trades).collect()] == [("EUR", 2500, 250.0, 750.0, 500.0)]
    ledger.write_ledger(feed.limit(0), archive.limit(0), scratch_dir)
    assert ledger.read_ledger(spark, scratch_dir).isEmpty()


def test_currency_positions(spark, tables):
    fed, kept = copies(spark, tables)
    hours = defaultdict(lambda: [0, Fraction(0), Fraction(0)])
    for hour, text in fed.keys() | kept.keys():
        reason, t = parse_line(text)
        if reason is None:
            n, placed = max(fed[hour, text], kept[hour, text]), floor_time(t["timePlaced"], 3600)
            for currency in {t["currencyFrom"], t["currencyTo"]}:
                row = hours[placed, currency]
                row[0] += n
                row[1] += n * Fraction(t["amountSell"]) * (currency == t["currencyFrom"])
                row[2] += n * Fraction(t["amountBuy"]) * (currency == t["currencyTo"])
    want, so_far = {}, defaultdict(Fraction)
    for (hour, currency), (n, sold, bought) in sorted(hours.items()):
        so_far[currency] += bought - sold
        want[hour, currency] = (n, float(sold), float(bought), float(so_far[currency]))
    found = {(aware(r.hour_start), r.currency): tuple(r)[2:] for r in q.currency_positions(spark, tables).collect()}
    assert found == want and want


def strays(trades):
    """Line id, market rate and trades behind it of each off-market trade."""
    pairs = defaultdict(list)
    for t in trades:
        if t["amountSell"] > 0 and t["amountBuy"] > 0:
            pairs[t["currencyFrom"], t["currencyTo"]].append(t)
    found = {}
    for t in trades:
        before = [m for m in pairs[t["currencyFrom"], t["currencyTo"]] if 0 < (t["timePlaced"] - m["timePlaced"]).total_seconds() <= 300]
        if before and t["rate"]:
            rate = sum(Fraction(m["amountBuy"]) for m in before) / sum(Fraction(m["amountSell"]) for m in before)
            if abs(Fraction(t["rate"]) - rate) > rate / 50:
                found[t["line_id"]] = (pytest.approx(float(rate), rel=1e-12), len(before))
    return found


def test_off_market_trades(spark, tables):
    lines = {r["line_id"]: r for r in rows(spark, tables, "trade_feed")}
    want = strays(accepted_rows(lines.values()))
    found = q.off_market_trades(spark, tables).collect()
    assert {r.line_id: (r.marketRate, r.marketTrades) for r in found} == want and len(found) == len(want) > 0


def test_off_market_limits(spark):
    """Exactly 2% and exactly five minutes, across the full hour; amounts without a market, and an endless rate."""
    hour, second = dt.datetime(2026, 5, 4, 11), dt.timedelta(seconds=1)
    market_at = hour - 299 * second
    trades = [
        (1, market_at, 1000.3, 747.1, 0.0), (2, market_at, 0.1, 0.2, 0.0), (3, market_at, -5.0, 9.0, 0.7), (4, market_at, float("inf"), 1.0, 0.7),
        (5, hour, 0.0, 0.0, 747.3 / 1000.4 * 1.0201), (6, hour + second, 0.0, 0.0, 1.0), (7, hour + 2 * second, 0.0, 0.0, 1.0),
        (8, hour, 0.0, 0.0, float("inf")), (9, hour, 0.0, 0.0, 747.3 / 1000.4 * 0.9801),
        (20, hour + 1000 * second, 50.0, 25.0, 0.0), (21, hour + 1001 * second, 0.0, 0.0, 0.51), (22, hour + 1001 * second, 0.0, 0.0, 0.49),
        (23, hour + 1001 * second, 0.0, 0.0, 0.5100000000000001), (24, hour + 1001 * second, 0.0, 0.0, -0.5),
    ]
    df = spark.createDataFrame([(i, "FR", "EUR", "GBP", t, s, b, r) for i, t, s, b, r in trades],
                               "line_id long, originatingCountry string, currencyFrom string, currencyTo string, timePlaced timestamp, amountSell double, amountBuy double, rate double")
    found = {r.line_id: r.marketTrades for r in market.off_market_trades(df).collect()}
    assert found == {5: 2, 6: 2, 8: 2, 23: 1, 24: 1}
    assert market.off_market_trades(df.limit(0)).isEmpty()


def test_load_ramp(spark, small, scratch_dir):
    feed = read_table(spark, small, "trade_feed")
    report = load_ramp.run_load_ramp(spark, feed, f"{scratch_dir}/store", f"{scratch_dir}/run", first=2000, step=1500).collect()
    ordered = sorted(rows(spark, small, "trade_feed"), key=lambda r: r["line_id"])
    low = 0
    for n, r in enumerate(report):
        batch = ordered[low : low + 2000 + 1500 * n]
        trades = accepted_rows(batch)
        keys = {tuple(t[k] for k in KEY) for t in trades}
        assert (r.batch_no, r.lines, r.accepted, r.documents, r.passed, r.inTime) == (n + 1, len(batch), len(trades), len(keys), True, r.seconds <= 1)
        assert r.amountSell == pytest.approx(float(sum(t["amountSell"] for t in trades)), rel=1e-12) and r.seconds > 0
        low += len(batch)
    assert low == len(ordered) and len(report) > 2
    docs, sent = read_set(spark, f"{scratch_dir}/store", "fx_stream_results"), spark.read.parquet(f"{scratch_dir}/run/sent")
    start = int(min(aware(r["received_at"]) for r in ordered).timestamp())
    lost = docs.orderBy("doc_id").first().doc_id
    assert {r.batch_no: r.faults for r in load_ramp.judge_batches(docs.filter(F.col("doc_id") != lost), sent, start).collect()}[1] == 1


def test_load_ramp_starts_its_query_once(spark, scratch_dir, monkeypatch):
    starts, start = [], load_ramp.start_document_store
    monkeypatch.setattr(load_ramp, "start_document_store", lambda *args, **named: starts.append(1) or start(*args, **named))
    feed = spark.createDataFrame([(i, dt.datetime(2026, 5, 4), "null") for i in range(9)], "line_id long, received_at timestamp, value string")
    report = load_ramp.run_load_ramp(spark, feed, f"{scratch_dir}/store", f"{scratch_dir}/run", first=2, step=1).collect()
    assert [r.lines for r in report] == [2, 3, 4] and len(starts) == 1


def test_load_ramp_without_trades(spark, scratch_dir, monkeypatch):
    feed = spark.createDataFrame([(i, dt.datetime(2026, 5, 4), "null") for i in (1, 1, 2)], "line_id long, received_at timestamp, value string")
    report = load_ramp.run_load_ramp(spark, feed, f"{scratch_dir}/store", f"{scratch_dir}/a").collect()
    assert [tuple(r)[:7] for r in report] == [(1, 3, 0, 0, None, None, True)]
    assert load_ramp.run_load_ramp(spark, feed.limit(0), f"{scratch_dir}/store", f"{scratch_dir}/b").isEmpty()
    wrong = spark.createDataFrame([(1, 3, 1, 5.0, 5.0, 1)], "batch_no long, accepted long, documents long, amountSell double, amountBuy double, faults long")
    monkeypatch.setattr(load_ramp, "judge_batches", lambda *args: wrong)
    with pytest.raises(VerificationFailed):
        load_ramp.run_load_ramp(spark, feed, f"{scratch_dir}/store", f"{scratch_dir}/c")
