"""Streaming jobs that store result documents, and the batch figures behind them.

Document ids depend only on a document's time range and key, so a repeated
micro-batch or another run replaces documents and never adds any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxroll.functions.parse import parse_lines
from fxroll.functions.timeparse import floor_seconds
from fxroll.operators.corrections import WINDOW, WINDOW_SECONDS
from fxroll.operators.feedhealth import path_hour
from fxroll.operators.rollup import amounts, batch_partials, mean_rate, merge_partials, running_sum
from fxroll.operators.store_ops import batch_documents, stream_documents
from fxroll.schema import BATCH_INDEX, KEY, STREAM_INDEX
from fxroll.sources.store import write_changes
from fxroll.streaming.jobs import BATCH_COL, SECOND_KEY, _start, _validated, state_on_disk, writer_id


def _figures(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    return partials.select(*by, "tradeCount", *amounts(), mean_rate(), "_rep.userId", "_rep.timePlaced")


def start_document_store(
    lines: DataFrame, store: str, checkpoint: str, available_now: bool = False, trigger_seconds: int = 1
) -> StreamingQuery:
    """Store the per-second roll-up as streaming result documents while the feed arrives.

    The query's state holds the figures of every second and key. Where a later
    micro-batch brings more trades of a second, its documents are written again
    with all of them.
    """
    accepted = parse_lines(lines).filter("accepted").withColumn("batch_time", floor_seconds(F.col("received_at"), 1))
    ordered = accepted.withColumn("_order", F.coalesce("line_id", F.unix_micros("received_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = stream_documents(_figures(batch, SECOND_KEY))
        write_changes(docs, store, STREAM_INDEX, writer_id(batch.sparkSession, checkpoint), batch_id)

    with state_on_disk(lines.sparkSession):
        return _start(batch_partials(ordered, SECOND_KEY, "_order"), handle, None, checkpoint, available_now, trigger_seconds, "update")


HOUR_WINDOW = ["hour_start"] + WINDOW


def start_batch_revisions(
    archive_lines: DataFrame,
    store: str,
    result_path: str,
    checkpoint: str,
    quarantine_path: str,
    available_now: bool = False,
    trigger_seconds: int = 60,
) -> StreamingQuery:
    """Bring the batch results up to date with every archive file that lands, and keep what each hour added.

    ``archive_lines`` holds file_path and value, and line_no or block_start.
    Under ``result_path`` stand the exact figures that each arrival hour added to
    a window and key, grouped by placement day. Documents are written again for
    the windows that a micro-batch touched, from the figures of their days alone.
    """
    spark = archive_lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if "line_no" not in batch.columns:
            batch = batch.withColumn("line_no", F.struct("block_start", F.monotonically_increasing_id().alias("row")))
        parsed = _validated(batch, quarantine_path, batch_id, ["file_path", "line_no", "value"])
        accepted = parsed.filter("accepted").select(
            path_hour(F.col("file_path")).alias("hour_start"), floor_seconds(F.col("timePlaced"), WINDOW_SECONDS).alias("window_start"),
            *KEY, "userId", "timePlaced", "amountSell", "amountBuy", "rate", F.struct("file_path", "line_no").alias("_order"))
        added = batch_partials(accepted, HOUR_WINDOW, "_order").withColumn("day", F.floor(F.unix_seconds("window_start") / 86400))
        added = added.withColumn(BATCH_COL, F.lit(batch_id)).persist()
        writer = added.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", BATCH_COL).parquet(result_path)
        days = [r.day for r in added.select("day").distinct().collect()]
        if days:
            touched = spark.read.option("basePath", result_path).parquet(*[f"{result_path}/day={day}" for day in days])
            touched = touched.join(added.select(*WINDOW).distinct(), WINDOW, "left_semi")
            docs = batch_documents(_figures(merge_partials(touched, WINDOW), WINDOW))
            write_changes(docs, store, BATCH_INDEX, writer_id(spark, checkpoint), batch_id)
        added.unpersist()
        parsed.unpersist()

    return _start(archive_lines, handle, result_path, checkpoint, available_now, trigger_seconds)


def read_revisions(spark: SparkSession, result_path: str) -> DataFrame:
    """Every revision of every window and key: what an arrival hour added, and the figures up to that hour."""
    added = merge_partials(spark.read.parquet(result_path), HOUR_WINDOW)
    so_far = Window.partitionBy(*WINDOW).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = added.select(
        *HOUR_WINDOW, F.count("*").over(so_far).alias("revision"), F.col("tradeCount").alias("addedCount"),
        F.sum("tradeCount").over(so_far).alias("tradeCount"),
        *[running_sum(name, so_far).alias(name) for name in ("_sellSum", "_buySum", "_rateSum")])
    return summed.select(*HOUR_WINDOW, "revision", "addedCount", "tradeCount", *amounts(), mean_rate())
