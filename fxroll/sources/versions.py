"""Stored tables that are replaced whole and stay readable while that happens.

Every replacement writes a folder of its own. A row in ``marks`` then names that
folder as the current one, so a write that stops halfway changes nothing for
readers, and the next attempt starts anew. Folders of earlier versions are left;
remove them once nobody reads them. One job at a time may replace a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MARKS = "version long, folder string, taken map<string,long>"


def current_mark(spark: SparkSession, path: str) -> Row | None:
    """The newest complete version: its number, its folder, and what it says it has taken in."""
    try:
        marks = spark.read.schema(_MARKS).parquet(f"{path}/marks")
    except AnalysisException:
        return None
    return marks.orderBy(F.desc("version")).first()


def replace_table(table: DataFrame, path: str, partition_by: Sequence[str] = (), taken: dict[str, int] | None = None) -> None:
    """Make ``table``, which may be read from ``path`` itself, the current version."""
    spark = table.sparkSession
    newest, folder = current_mark(spark, path), f"files-{uuid.uuid4().hex}"
    table.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    mark = [((newest.version if newest else 0) + 1, folder, taken or {})]
    spark.createDataFrame(mark, _MARKS).coalesce(1).write.mode("append").parquet(f"{path}/marks")


def read_table_version(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The current version; None where none was ever completed. A table without rows needs its ``schema``."""
    mark = current_mark(spark, path)
    if mark is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/{mark.folder}")
