"""Windows, batch recomputation and corrections: laws and a plain-Python check."""

import datetime as dt

from pyspark.sql import functions as F

import bruteforce as bf
from fxroll.operators import corrections
from fxroll.operators.rollup import merged_sum
from fxroll.plans import queries as q
from fxroll.sources.tables import read_table

UTC = dt.timezone.utc


def test_compaction_keeps_totals(spark, odd):
    sums = q._stream_sums(spark, odd)
    compacted = corrections.compact(sums)
    a = sums.agg(F.sum("tradeCount"), merged_sum("_sellSum"), merged_sum("_rateSum")).first()
    b = compacted.agg(F.sum("tradeCount"), merged_sum("_sellSum"), merged_sum("_rateSum")).first()
    assert tuple(a) == tuple(b)


def test_batch_recompute_matches_python(spark, odd):
    rows = [r.asDict() for r in read_table(spark, odd, "trade_archive").collect()]
    accepted = bf.accepted_rows(rows)
    groups = bf.group(accepted, lambda r: (bf.floor_time(r["timePlaced"], 300),) + tuple(r[k] for k in bf.KEY))
    got = {(r.window_start.replace(tzinfo=UTC),) + tuple(r[k] for k in bf.KEY): r
           for r in q.batch_recompute(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, members in groups.items():
        first = min(members, key=lambda m: (m["file_path"], m["line_no"]))
        want = bf.figures(members)
        assert got[k].tradeCount == want["tradeCount"] and got[k].amountSell == want["amountSell"]
        assert got[k].userId == first["userId"]


def test_corrections_replace_closed_windows(spark, odd):
    served = q.apply_corrections(spark, odd)
    cutoff = q.CORRECTION_CUTOFF
    for r in served.collect():
        end = r.window_start.replace(tzinfo=UTC) + dt.timedelta(minutes=5)
        assert r.source == ("batch" if end <= cutoff else "stream")
    recomputed = q.batch_recompute(spark, odd)
    closed = recomputed.filter(F.col("window_end") <= F.lit(cutoff))
    assert served.filter("source = 'batch'").count() == closed.count()
    again = q.apply_corrections(spark, odd)
    assert sorted(map(tuple, served.collect())) == sorted(map(tuple, again.collect()))


def test_reconcile_statuses(spark, odd):
    rows = q.reconcile_layers(spark, odd).collect()
    for r in rows:
        if r.status == "stream_only":
            assert r.batchCount is None and r.deltaCount == -r.streamCount
        elif r.status == "batch_only":
            assert r.streamCount is None and r.deltaCount == r.batchCount
        elif r.status == "match":
            assert r.deltaCount == 0 and r.deltaAmountSell == 0
    assert {r.status for r in rows} <= {"stream_only", "batch_only", "match", "differs"}
