"""Jobs that store documents and archive files: cut anywhere, stopped, restarted and repeated."""

import os

import pytest
from pyspark.sql import functions as F
from fxroll.schema import KEY, STORE_SCHEMA, STREAM_INDEX
from fxroll.sources.store import publish, read_store, rewrite_store, write_changes, write_documents
from fxroll.sources.versions import read_table_version, replace_table
from fxroll.streaming.documents import  start_document_store


def rows(df, cols=None):
    return sorted(map(str, (df.select(*cols) if cols else df).collect()))


def landed_parts(table, landing, parts=3):
    """Write one part of the rows after the other, dealt at random, and yield after each."""
    for part in range(parts):
        table.filter(F.pmod(F.xxhash64("line_id", "value"), F.lit(parts)) == part).write.parquet(f"{landing}/part{part}")
        yield part


def doc(spark, doc_id, user):
    return spark.createDataFrame([(doc_id, STREAM_INDEX, user, *[None] * 8)], STORE_SCHEMA)


def test_changes_replace_single_documents(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    write_documents(doc(spark, "a", "1").union(doc(spark, "b", "1")), store)
    write_changes(doc(spark, "a", "2"), store, STREAM_INDEX, "job", 0)
    write_changes(doc(spark, "c", "2"), store, STREAM_INDEX, "job", 1)
    write_changes(doc(spark, "c", "2"), store, STREAM_INDEX, "job", 1)

    def stored():
        return sorted((r.doc_id, r.userId) for r in read_store(spark, store).collect())

    assert stored() == [("a", "2"), ("b", "1"), ("c", "2")]
    rewrite_store(spark, store, lambda docs: docs.filter("doc_id <> 'b'"))
    assert stored() == [("a", "2"), ("c", "2")]
    write_changes(doc(spark, "a", "3"), store, STREAM_INDEX, "job", 2)
    assert stored() == [("a", "3"), ("c", "2")]
    publish(spark, doc(spark, "z", "1"), store, STREAM_INDEX)
    assert stored() == [("z", "1")]


def test_a_write_that_fails_leaves_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert read_table_version(spark, path) is None
    replace_table(spark.range(5), path)
    broken = spark.range(100).select(F.expr("CASE WHEN id < 90 THEN id ELSE raise_error('stopped halfway') END").alias("id"))
    with pytest.raises(Exception, match="stopped halfway"):
        replace_table(broken, path)
    assert read_table_version(spark, path).count() == 5
    replace_table(read_table_version(spark, path).filter("id > 2"), path)
    assert read_table_version(spark, path).count() == 2
