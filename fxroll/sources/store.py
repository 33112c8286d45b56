"""The result store: result documents by result set, replaced whole or one by one.

Each result set is a folder below the store's root. It holds a table that is
replaced whole (see :mod:`fxroll.sources.versions`) and, under ``changes``, the
documents that streaming jobs have written since. Of documents with the same id
the latest counts, so writing one again replaces it. Nothing is ever overwritten
in place: a job that fails leaves the documents as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxroll.schema import BATCH_INDEX, STORE_SCHEMA, STREAM_INDEX
from fxroll.sources.versions import current_mark, read_table_version, replace_table

RESULT_SETS = [STREAM_INDEX, BATCH_INDEX]

_CHANGES = T.StructType(
    STORE_SCHEMA.fields
    + [T.StructField("written", T.TimestampType()), T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())]
)


def set_path(root: str, index_name: str) -> str:
    return f"{root.rstrip('/')}/{index_name}"


def _changes(spark: SparkSession, root: str, index_name: str) -> DataFrame | None:
    try:
        return spark.read.schema(_CHANGES).parquet(f"{set_path(root, index_name)}/changes")
    except AnalysisException:
        return None


def write_changes(docs: DataFrame, root: str, index_name: str, writer: str, batch: int) -> None:
    """Add documents to a result set or replace those with the same ids.

    ``writer`` names the job and ``batch`` counts its writes. A repeated write
    stands beside the first one and replaces its documents.
    """
    path = f"{set_path(root, index_name)}/changes/writer={writer}/batch={batch}/try={uuid.uuid4().hex}"
    docs.select(*STORE_SCHEMA.fieldNames(), F.current_timestamp().alias("written")).write.parquet(path)


def read_set(spark: SparkSession, root: str, index_name: str) -> DataFrame:
    """The documents of one result set; no rows where nothing was ever stored."""
    path = set_path(root, index_name)
    stored = read_table_version(spark, path, STORE_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], STORE_SCHEMA)
    changes = _changes(spark, root, index_name)
    if changes is None:
        return stored
    mark = current_mark(spark, path)
    for writer, upto in (mark.taken if mark else {}).items():
        changes = changes.filter((F.col("writer") != writer) | (F.col("batch") > upto))
    latest = changes.groupBy("doc_id").agg(F.max_by(F.struct(*STORE_SCHEMA.fieldNames()), F.struct("written", "batch")).alias("d"))
    newer = latest.select("d.*")
    return stored.join(newer.select("doc_id"), "doc_id", "left_anti").select(*STORE_SCHEMA.fieldNames()).unionByName(newer)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document, with the fixed schema even when the store is empty or missing."""
    first, second = (read_set(spark, root, name) for name in RESULT_SETS)
    return first.unionByName(second)


def _taken(spark: SparkSession, root: str, index_name: str, back: int) -> dict[str, int]:
    """Per streaming job, its newest write but ``back``."""
    changes = _changes(spark, root, index_name)
    if changes is None:
        return {}
    return {r.writer: r.newest - back for r in changes.groupBy("writer").agg(F.max("batch").alias("newest")).collect()}


def publish(spark: SparkSession, docs: DataFrame, root: str, index_name: str) -> DataFrame:
    """Replace one result set with those of ``docs`` that belong to it; returns the store."""
    taken = _taken(spark, root, index_name, back=0)
    replace_table(docs.filter(F.col("index_name") == index_name).select(*STORE_SCHEMA.fieldNames()), set_path(root, index_name), taken=taken)
    return read_store(spark, root)


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Replace both result sets with ``docs``; returns the store."""
    for name in RESULT_SETS:
        publish(docs.sparkSession, docs, root, name)
    return read_store(docs.sparkSession, root)


def reset_results(spark: SparkSession, root: str, index_names: list[str] | None = None) -> DataFrame:
    """Empty the given result sets (both by default); returns the store read afterwards."""
    for name in index_names or RESULT_SETS:
        publish(spark, spark.createDataFrame([], STORE_SCHEMA), root, name)
    return read_store(spark, root)


def rewrite_store(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace each result set by what ``change`` makes of it; returns the store.

    Streaming jobs may go on meanwhile. What they write from now on stays apart,
    and so does each one's newest write, which a restart may repeat.
    """
    for name in RESULT_SETS:
        taken = _taken(spark, root, name, back=1)
        replace_table(change(read_set(spark, root, name)).select(*STORE_SCHEMA.fieldNames()), set_path(root, name), taken=taken)
    return read_store(spark, root)


def write_expected_file(lines: DataFrame, path: str) -> None:
    """Write expected-file lines (column ``line``) as a set of text files, replacing any earlier set."""
    lines.select("line").write.mode("overwrite").text(path)


def write_served(served: DataFrame, path: str) -> None:
    """Make ``served``, which holds every window, the served table; its files are grouped by placement day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window_start")) / 86400).cast("int"))
    replace_table(served.withColumn("day", day), path, partition_by=["day"])
