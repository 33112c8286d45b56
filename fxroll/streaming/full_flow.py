"""A test of the whole flow: planned load through the streaming and the batch job, and a verdict on what both stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.numbers import number_from_text
from fxroll.functions.parse import parse_lines
from fxroll.functions.timeparse import floor_seconds
from fxroll.operators.corrections import WINDOW, WINDOW_SECONDS, recompute, recomputed_figures
from fxroll.operators.loadgen import expand_trades
from fxroll.operators.rollup import exact_sum, rollup, total
from fxroll.operators.store_ops import batch_documents, document_start
from fxroll.schema import BATCH_INDEX
from fxroll.sources.store import RESULT_SETS, publish, read_store, reset_results
from fxroll.streaming.documents import start_document_store
from fxroll.streaming.sources import feed_stream

#: Stored sums may differ from those of the lines by this share.
TOLERANCE = 1e-9


def judge_documents(docs: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row for each result set: its totals, and whether its sums equal those of the accepted trades everywhere.

    Sums are compared per five-minute window and key; none may be missing or extra.
    """
    typed = docs.select(
        "index_name", floor_seconds(document_start(F.col("doc_id")), WINDOW_SECONDS).alias("window_start"), *WINDOW[1:],
        *[number_from_text(F.col(c)).alias(c) for c in ("amountSell", "amountBuy", "rate")])
    names = docs.sparkSession.createDataFrame([(name,) for name in RESULT_SETS], "index_name string")
    totals = typed.groupBy("index_name").agg(
        F.count("*").alias("documents"), *[exact_sum(c, f"_{c}") for c in ("rate", "amountSell", "amountBuy")])
    placed = accepted.withColumn("window_start", floor_seconds(F.col("timePlaced"), WINDOW_SECONDS))
    want = rollup(placed, WINDOW, with_mean=False).select(*WINDOW, F.struct("amountSell", "amountBuy").alias("want"))
    want = want.withColumn("index_name", F.explode(F.array(*map(F.lit, RESULT_SETS))))
    have = rollup(typed, ["index_name", *WINDOW], with_mean=False).select("index_name", *WINDOW, F.struct("amountSell", "amountBuy").alias("have"))

    def near(c: str):
        a, b = F.col(f"want.{c}"), F.col(f"have.{c}")
        return F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))

    equal = F.coalesce(near("amountSell") & near("amountBuy"), F.lit(False))
    faults = want.join(have, ["index_name", *WINDOW], "full_outer").filter(~equal).groupBy("index_name").count()
    return names.join(totals, "index_name", "left").join(faults, "index_name", "left").select(
        "index_name", F.coalesce("documents", F.lit(0)).cast("long").alias("documents"), total("_rate").alias("rateSum"),
        total("_amountSell").alias("amountSellSum"), total("_amountBuy").alias("amountBuySum"), F.col("count").isNull().alias("passed"))


def run_full_flow(spark: SparkSession, plans: DataFrame, store: str, work: str) -> tuple[DataFrame, float]:
    """Empty both result sets, send the planned lines through both jobs, and judge what the store then holds.

    ``work`` is a new folder for the landed lines and the stream's checkpoint.
    Returns the verdict and the streaming job's lines per second.
    """
    reset_results(spark, store)
    lines = expand_trades(plans).select(
        F.xxhash64("plan_id", "second", "copy_no").alias("line_id"), F.col("second").alias("received_at"), "value")
    lines.write.parquet(f"{work}/landing")
    query = start_document_store(feed_stream(spark, f"{work}/landing"), store, f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    took = [(p["numInputRows"], p["durationMs"]["triggerExecution"]) for p in query.recentProgress if p["numInputRows"]]
    landed = spark.read.parquet(f"{work}/landing")
    accepted = parse_lines(landed.withColumn("file_path", F.lit("load")).withColumn("line_no", F.col("line_id"))).filter("accepted")
    publish(spark, batch_documents(recomputed_figures(recompute(accepted))), store, BATCH_INDEX)
    speed = 1000 * sum(rows for rows, _ in took) / max(1, sum(ms for _, ms in took))
    return judge_documents(read_store(spark, store), accepted), speed
