"""Five-minute windows: streamed figures, batch recomputation and corrections.

Streamed figures come from one-second batches grouped also by five-minute
placement window, keeping the exact rate sum so windows can be merged later.
The batch layer recomputes the same windows from the archive. Closed windows
are served from the recomputation, open ones from the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.functions.timeparse import floor_seconds
from fxroll.operators.feedhealth import path_hour
from fxroll.operators.rollup import combined, measure_aggs, merged_sum, representative_agg, total
from fxroll.schema import KEY

WINDOW_SECONDS = 300
WINDOW = ["window_start"] + KEY


def windowed(trades: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return trades.withColumn("window_start", floor_seconds(F.col("timePlaced"), seconds))


def stream_window_sums(accepted: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Exact sums per one-second arrival batch, placement window and key.

    Returns decimal sums (``_sellSum``, ``_buySum``, ``_rateSum``) so windows
    can be merged without drift; see :func:`window_figures` for doubles.
    """
    with_batch = windowed(accepted, seconds).withColumn("batch_time", floor_seconds(F.col("received_at"), 1))
    return with_batch.groupBy("batch_time", *WINDOW).agg(*measure_aggs())


def window_figures(sums: DataFrame, by: list[str]) -> DataFrame:
    """Doubles from decimal sums: tradeCount, amountSell, amountBuy, rateSum."""
    return sums.select(
        *by,
        "tradeCount",
        total("_sellSum").alias("amountSell"),
        total("_buySum").alias("amountBuy"),
        total("_rateSum").alias("rateSum"),
    )


def compact(stream_sums: DataFrame, count_batches: bool = True) -> DataFrame:
    """Merge per-second rows into one row per window and key (decimal sums kept).

    ``batches`` (distinct contributing seconds) needs a distinct aggregation;
    callers that only need the sums can leave it out.
    """
    aggs = [
        F.sum("tradeCount").alias("tradeCount"),
        merged_sum("_sellSum"),
        merged_sum("_buySum"),
        merged_sum("_rateSum"),
    ]
    if count_batches:
        aggs.append(F.countDistinct("batch_time").alias("batches"))
    return stream_sums.groupBy(*WINDOW).agg(*aggs)


def compacted_figures(compacted: DataFrame) -> DataFrame:
    return compacted.select(
        *WINDOW,
        "tradeCount",
        total("_sellSum").alias("amountSell"),
        total("_buySum").alias("amountBuy"),
        total("_rateSum").alias("rateSum"),
        (total("_rateSum") / F.col("tradeCount")).alias("meanRate"),
        "batches",
    )


def recompute(accepted_archive: DataFrame, seconds: int = WINDOW_SECONDS, representative: bool = True) -> DataFrame:
    """Batch roll-up per window and key from archived lines (decimal sums kept).

    The representative trade is the accepted one with the smallest
    (file_path, line_no); it needs a sort-based aggregate, so callers that
    only need the sums can leave it out and keep a hash aggregate.
    """
    rows = windowed(accepted_archive, seconds)
    if not representative:
        return rows.groupBy(*WINDOW).agg(*measure_aggs())
    rows = rows.withColumn("_ord", F.struct("file_path", "line_no"))
    return rows.groupBy(*WINDOW).agg(*measure_aggs(), representative_agg("_ord"))


def recomputed_figures(recomputed: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    return recomputed.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        *KEY,
        "tradeCount",
        total("_sellSum").alias("amountSell"),
        total("_buySum").alias("amountBuy"),
        total("_rateSum").alias("rateSum"),
        (total("_rateSum") / F.col("tradeCount")).alias("meanRate"),
        F.col("_rep.userId").alias("userId"),
        F.col("_rep.timePlaced").alias("timePlaced"),
    )


def _closed(cutoff: dt.datetime, seconds: int):
    end_micros = F.unix_micros(F.col("window_start")) + F.lit(seconds * 1_000_000)
    cutoff_utc = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
    cutoff_micros = int(cutoff_utc.timestamp()) * 1_000_000 + cutoff_utc.microsecond
    return end_micros <= F.lit(cutoff_micros)


def corrected(compacted: DataFrame, recomputed: DataFrame, cutoff: dt.datetime, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Served figures: closed windows (end at or before ``cutoff``) from the batch layer only,
    other windows from the stream only. Whole windows are replaced, so streamed keys the
    recomputation lacks disappear from closed windows."""
    cols = [*WINDOW, "tradeCount", "_sellSum", "_buySum", "_rateSum"]
    batch = recomputed.filter(_closed(cutoff, seconds)).select(*cols, F.lit("batch").alias("source"))
    stream = compacted.filter(~_closed(cutoff, seconds)).select(*cols, F.lit("stream").alias("source"))
    served = batch.unionByName(stream)
    return served.select(
        *WINDOW,
        "tradeCount",
        total("_sellSum").alias("amountSell"),
        total("_buySum").alias("amountBuy"),
        (total("_rateSum") / F.col("tradeCount")).alias("meanRate"),
        "source",
    )


def reconcile(compacted: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Streamed against recomputed figures per window and key, with deltas and a status."""
    s = compacted.select(*WINDOW, F.col("tradeCount").alias("sc"), F.col("_sellSum").alias("ss"), F.col("_buySum").alias("sb"))
    b = recomputed.select(*WINDOW, F.col("tradeCount").alias("bc"), F.col("_sellSum").alias("bs"), F.col("_buySum").alias("bb"))
    j = s.join(b, WINDOW, "full_outer")
    status = (
        F.when(F.col("bc").isNull(), F.lit("stream_only"))
        .when(F.col("sc").isNull(), F.lit("batch_only"))
        .when((F.col("sc") == F.col("bc")) & (F.col("ss") == F.col("bs")) & (F.col("sb") == F.col("bb")), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.withColumn("_delta", combined("bs", "ss", "-")).select(
        *WINDOW,
        F.col("sc").alias("streamCount"),
        F.col("bc").alias("batchCount"),
        total("ss").alias("streamAmountSell"),
        total("bs").alias("batchAmountSell"),
        (F.coalesce(F.col("bc"), F.lit(0)) - F.coalesce(F.col("sc"), F.lit(0))).cast("long").alias("deltaCount"),
        total("_delta").alias("deltaAmountSell"),
        status.alias("status"),
    )


def correction_candidates(
    archived: DataFrame, streamed: DataFrame, recomputed_at: dt.datetime, share: float = 0.01, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Served windows that too many trades reached after the last recomputation.

    ``archived`` and ``streamed`` are accepted trades of archive and feed. A
    window is served if it ended by ``recomputed_at``, from the archive files of
    earlier arrival hours. Returned are those where trades that arrived since then
    exceed ``share`` of the served ones. A feed line counts once.
    """
    served = windowed(archived, seconds).filter(_closed(recomputed_at, seconds) & (path_hour(F.col("file_path")) < floor_seconds(F.lit(recomputed_at), 3600)))
    late = windowed(streamed.filter(F.col("received_at") >= F.lit(recomputed_at)), seconds).filter(_closed(recomputed_at, seconds))
    both = served.select("window_start", F.lit(1).alias("served"), F.lit(0).alias("late")).unionByName(
        late.select("line_id", "window_start").distinct().select("window_start", F.lit(0).alias("served"), F.lit(1).alias("late")))
    counted = both.groupBy("window_start").agg(F.sum("served").alias("servedCount"), F.sum("late").alias("lateCount"))
    return counted.filter(F.col("lateCount") > F.col("servedCount") * F.lit(str(share)).cast("decimal(9,8)"))
