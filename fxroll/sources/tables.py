"""Reading the input tables of a table folder by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """The same table as a stream of its files, whether it is stored as one file or as a folder of files."""
    # Spark takes the plain path of a stream for a folder; a pattern may also match a single file.
    return spark.readStream.schema(schema).parquet(table_path(tables_dir, f"{{{name}}}"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than task slots before CPU-heavy parsing.

    A large input already has many splits and is left alone; a small file
    with one or two row groups would otherwise parse on one or two cores.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
