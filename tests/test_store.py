"""Result store: reset, deduplicate and rewrite, export of expected lines."""

import os

from fxroll.operators import store_ops, verify
from fxroll.schema import STORE_SCHEMA
from fxroll.sources.store import read_store, reset_results, rewrite_store, write_documents
from fxroll.sources.tables import read_table


def test_reset_then_read_is_empty_with_schema(spark, small, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    write_documents(read_table(spark, small, "stream_docs"), root)
    assert read_store(spark, root).count() > 0
    after = reset_results(spark, root)
    assert after.count() == 0 and after.schema == STORE_SCHEMA
    assert reset_results(spark, os.path.join(scratch_dir, "missing")).count() == 0


def test_dedupe_rewrite(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    docs = read_table(spark, odd, "stream_docs")
    write_documents(docs, root)
    groups = store_ops.duplicate_groups(docs).collect()
    extra = sum(g.copies - 1 for g in groups)
    kept = rewrite_store(spark, root, store_ops.deduplicated)
    assert kept.count() == docs.count() - extra
    assert store_ops.duplicate_groups(read_store(spark, root)).count() == 0
    assert {g.keepDocId for g in groups} <= {r.doc_id for r in kept.select("doc_id").collect()}


def test_exported_lines_verify(spark, odd):
    docs = read_table(spark, odd, "stream_docs")
    lines = store_ops.expected_lines(docs)
    expected = lines.selectExpr("row_number() OVER (ORDER BY doc_id) AS line_no", "line AS value")
    assert verify.verify(docs, expected).first().passed
    first = lines.orderBy("doc_id").first().line
    assert first.startswith('{"userId":') and '"timestamp":' in first and ", " not in first


def test_capped_counts_has_both_sets(spark):
    docs = spark.createDataFrame([], STORE_SCHEMA)
    rows = {r.index_name: r.cappedCount for r in store_ops.capped_counts(spark, docs).collect()}
    assert rows == {"fx_batch_results": 0, "fx_stream_results": 0}
