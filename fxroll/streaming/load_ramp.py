"""A performance test: the recorded feed sent again at a rising number of lines per second."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.numbers import number_from_text
from fxroll.functions.parse import parse_lines
from fxroll.operators.rollup import exact_sum, rollup, total
from fxroll.operators.store_ops import document_start
from fxroll.operators.verify import VerificationFailed
from fxroll.schema import KEY, STREAM_INDEX
from fxroll.sources.store import read_set, reset_results
from fxroll.streaming.documents import start_document_store
from fxroll.streaming.full_flow import TOLERANCE
from fxroll.streaming.sources import feed_stream

FIRST, STEP = 60_000, 10_000

REPORT = (
    "batch_no long, lines long, accepted long, documents long, amountSell double, amountBuy double, passed boolean, seconds double, inTime boolean"
)


class _Recording:
    """The feed's lines in order of line_id, written in parts so that a range of them is read from a few files."""

    def __init__(self, feed: DataFrame, path: str) -> None:
        # Lines that repeat an id are copies; their row number only spreads them over parts.
        parts = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        order = ["line_id", "_row"]
        ordered = feed.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(parts, *order).sortWithinPartitions(*order)
        numbered = ordered.select("line_id", "received_at", "value", F.spark_partition_id().alias("part"), F.expr("monotonically_increasing_id() & 8589934591").alias("at"))
        numbered.write.partitionBy("part").parquet(path)
        self.lines = feed.sparkSession.read.schema("line_id long, received_at timestamp, value string, at long, part int").parquet(path)
        sizes = self.lines.groupBy("part").agg(F.count("*").alias("n"), F.min(F.unix_seconds("received_at")).alias("first")).orderBy("part").collect()
        self.start = min((r["first"] for r in sizes), default=0)
        self.parts, self.ends = [r["part"] for r in sizes], list(accumulate(r["n"] for r in sizes))
        self.size = self.ends[-1] if sizes else 0

    def between(self, low: int, high: int) -> DataFrame:
        """The lines from number ``low`` up to, but not including, ``high``."""
        first, last = bisect_right(self.ends, low), bisect_right(self.ends, high - 1)
        before = [0, *self.ends]
        part, at = F.col("part"), F.col("at")
        return self.lines.filter(
            part.between(self.parts[first], self.parts[last])
            & ((part > self.parts[first]) | (at >= low - before[first]))
            & ((part < self.parts[last]) | (at < high - before[last])))


def judge_batches(docs: DataFrame, sent: DataFrame, start: int) -> DataFrame:
    """Per batch its accepted lines, its stored documents with their sums, and how many keys are missing, extra or wrong.

    ``sent`` holds the lines as they were sent: those of batch n arrived n seconds after ``start``.
    """
    accepted = parse_lines(sent).filter("accepted").withColumn("batch_no", F.unix_seconds("received_at") - start)
    want = rollup(accepted, ["batch_no", *KEY], with_mean=False).alias("want")
    have = docs.select(
        (F.unix_seconds(document_start(F.col("doc_id"))) - start).alias("batch_no"), *KEY, F.lit(1).alias("stored"),
        *[number_from_text(F.col(c)).alias(c) for c in ("amountSell", "amountBuy")]).alias("have")

    def near(c: str):
        a, b = F.col(f"want.{c}"), F.col(f"have.{c}")
        return (a == b) | (F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)))

    both = want.join(have, ["batch_no", *KEY], "full_outer").select(
        "batch_no", "tradeCount", "stored", "have.amountSell", "have.amountBuy", F.coalesce(near("amountSell") & near("amountBuy"), F.lit(False)).alias("equal"))
    judged = both.groupBy("batch_no").agg(
        F.sum("tradeCount").alias("accepted"), F.count("stored").alias("documents"), exact_sum("amountSell", "_sell"), exact_sum("amountBuy", "_buy"),
        F.count_if(~F.col("equal")).alias("faults"))
    return judged.select("batch_no", F.coalesce("accepted", F.lit(0)).alias("accepted"), "documents", total("_sell").alias("amountSell"), total("_buy").alias("amountBuy"), "faults")


def run_load_ramp(spark: SparkSession, feed: DataFrame, store: str, work: str, first: int = FIRST, step: int = STEP) -> DataFrame:
    """Send the recorded feed through the job that stores documents, ``first`` lines in the first second and ``step`` more in each later one.

    Every batch arrives within one second, so the job stores one document for each
    key that the batch trades. Returns a row for each batch: its figures, whether
    the store holds what was sent, and whether that took at most a second. Raises
    VerificationFailed if a batch was not stored right. The store's streaming
    results are emptied first; ``work`` is a new folder.
    """
    reset_results(spark, store, [STREAM_INDEX])
    recording = _Recording(feed, f"{work}/recording")
    batches, low, query, done = [], 0, None, -1
    try:
        while low < recording.size:
            number, high = len(batches) + 1, min(low + first + step * len(batches), recording.size)
            arrival = F.timestamp_seconds(F.lit(recording.start + number))
            recording.between(low, high).select("line_id", arrival.alias("received_at"), "value").write.mode("append").parquet(f"{work}/sent")
            # One query takes all batches: each start would load the figures of all earlier seconds again.
            query = query or start_document_store(feed_stream(spark, f"{work}/sent"), store, f"{work}/checkpoint")
            query.processAllAvailable()
            worked = [p for p in query.recentProgress if p["batchId"] > done and p["numInputRows"]]
            done = worked[-1]["batchId"]
            batches.append((number, high - low, sum(p["durationMs"]["triggerExecution"] for p in worked) / 1000))
            low = high
    finally:
        if query:
            query.stop()
    if not batches:
        return spark.createDataFrame([], REPORT)
    judged = judge_batches(read_set(spark, store, STREAM_INDEX), spark.read.parquet(f"{work}/sent"), recording.start)
    found = {r.batch_no: r for r in judged.collect()}
    rows = []
    for number, lines, seconds in batches:
        r = found.get(number)
        figures = (r.accepted, r.documents, r.amountSell, r.amountBuy, r.faults == 0) if r else (0, 0, None, None, True)
        rows.append((number, lines, *figures, seconds, seconds <= 1))
    if found.keys() - {number for number, *_ in batches} or not all(row[6] for row in rows):
        raise VerificationFailed(f"stored documents differ from the lines sent: {rows}")
    return spark.createDataFrame(rows, REPORT)
