"""Queries and upkeep over the result store (stored result documents)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.numbers import number_from_text
from fxroll.operators.rollup import exact_sum, total
from fxroll.schema import BATCH_INDEX, DOC_FIELDS, KEY, STREAM_INDEX

PAGE_SIZE = 1000

_GROUP = ["index_name"] + DOC_FIELDS


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Typed rows: numbers read from their text, epoch milliseconds as timestamps."""
    return docs.select(
        "doc_id",
        "index_name",
        "userId",
        *KEY,
        number_from_text(F.col("amountSell")).alias("amountSell"),
        number_from_text(F.col("amountBuy")).alias("amountBuy"),
        number_from_text(F.col("rate")).alias("rate"),
        F.timestamp_millis(F.col("timePlaced")).alias("timePlaced"),
        F.timestamp_millis(F.col("timestamp")).alias("timestamp"),
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents equal in every field but doc_id, with two or more members."""
    return (
        docs.groupBy(*_GROUP)
        .agg(F.min("doc_id").alias("keepDocId"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("keepDocId", "copies", "index_name", *KEY, "timestamp")
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """One document per identical group: the one with the smallest doc_id.

    The keepers are found by a partial-aggregated ``min`` per group, then
    matched back on the unique doc_id, so a hot group never lands in one task.
    """
    keepers = docs.groupBy(*_GROUP).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return docs.join(keepers, "doc_id", "left_semi")


def result_totals(docs: DataFrame) -> DataFrame:
    """Per result set: documents, and the sums of rate and amountBuy read from text."""
    numbers = docs.select("index_name", *[number_from_text(F.col(c)).alias(c) for c in ["rate", "amountBuy"]])
    sums = numbers.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("hits"), exact_sum("rate", "_rate"), exact_sum("amountBuy", "_buy")
    )
    return sums.select("index_name", "hits", total("_rate").alias("rateSum"), total("_buy").alias("amountBuySum"))


def browse(docs: DataFrame, index_name: str = STREAM_INDEX, page_size: int = PAGE_SIZE) -> DataFrame:
    """The first page of an index by timestamp (nulls last), then doc_id: a top-k, not a full sort."""
    return (
        docs.filter(F.col("index_name") == index_name)
        .orderBy(F.col("timestamp").asc_nulls_last(), F.col("doc_id").asc())
        .limit(page_size)
    )


def capped_counts(spark: SparkSession, docs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Documents on the first page of each result set: min(count, page size), 0 when empty."""
    counts = docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(BATCH_INDEX,), (STREAM_INDEX,)], "index_name string")
    return names.join(counts, "index_name", "left").select(
        "index_name", F.least(F.coalesce(F.col("n"), F.lit(0)), F.lit(page_size)).cast("long").alias("cappedCount")
    )


def expected_lines(docs: DataFrame, index_name: str = STREAM_INDEX) -> DataFrame:
    """Stored documents as expected-file lines: a compact JSON object of nine string values."""
    fields = F.struct(*[F.col(f).cast("string").alias(f) for f in DOC_FIELDS])
    line = F.to_json(fields, {"ignoreNullFields": "false"})
    return docs.filter(F.col("index_name") == index_name).select("doc_id", line.alias("line"))


def _doc_id(start: str):
    """An id made of the start of the document's time range, in epoch seconds, and a hash of its key.

    So republishing replaces documents and never adds any.
    """
    key = F.to_json(F.array(*KEY)).cast("binary")
    return F.concat(F.unix_seconds(start).cast("string"), F.lit("-"), F.substring(F.sha2(key, 256), 1, 24))


def document_start(doc_id: Column) -> Column:
    """The start of the second or window that a published document's id names."""
    return F.timestamp_seconds(F.regexp_extract(doc_id, "^(-?[0-9]+)-", 1).cast("long"))


def stream_documents(rollups: DataFrame, rate_col: str = "meanRate") -> DataFrame:
    """Per-second roll-up rows as streaming result documents.

    Amounts and rate are stored as Java double text; timePlaced and timestamp
    are the representative trade's epoch milliseconds.
    """
    millis = F.unix_millis(F.col("timePlaced"))
    return rollups.select(
        _doc_id("batch_time").alias("doc_id"),
        F.lit(STREAM_INDEX).alias("index_name"),
        "userId",
        *KEY,
        F.col("amountSell").cast("string").alias("amountSell"),
        F.col("amountBuy").cast("string").alias("amountBuy"),
        F.col(rate_col).cast("string").alias("rate"),
        millis.alias("timePlaced"),
        millis.alias("timestamp"),
    )


def batch_documents(recomputed: DataFrame) -> DataFrame:
    """Recomputed five-minute rows as batch result documents; timestamp is the window start."""
    return recomputed.select(
        _doc_id("window_start").alias("doc_id"),
        F.lit(BATCH_INDEX).alias("index_name"),
        "userId",
        *KEY,
        F.col("amountSell").cast("string").alias("amountSell"),
        F.col("amountBuy").cast("string").alias("amountBuy"),
        F.col("meanRate").cast("string").alias("rate"),
        F.unix_millis(F.col("timePlaced")).alias("timePlaced"),
        F.unix_millis(F.col("window_start")).alias("timestamp"),
    )
