"""Verification of stored results against an expected-results file.

A document is compared as nine texts (userId, the key, the three measures and
the two times). Stored strings are taken as they are and stored numbers in
decimal digits; an expected line gives a JSON string's value or a number's
literal. Null equals null.

Copies are counted per distinct document on both sides in one aggregation
(no join, no pairs), so the verdict needs a single shuffle and a hot
document is pre-aggregated on the map side:

* matchingPairs = sum of actual copies x expected copies,
* missing / unexpected = copies beyond those of the other side,
* passed = nothing missing and nothing unexpected (multiset equality),
* legacyPassed = the pair-counting rule: both counts and matchingPairs all equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxroll.functions.numbers import as_written
from fxroll.schema import DOC_FIELDS, STREAM_INDEX

_LINE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in DOC_FIELDS])

# Marks a line whose key set is exactly the nine document fields.
_NINE_KEYS = ",".join(sorted(DOC_FIELDS))


def stored_documents(docs: DataFrame, index_name: str = STREAM_INDEX, strict: bool = False) -> DataFrame:
    """Stored documents of one index as nine texts, with ``doc_id``."""
    cols = [F.col(f).cast("string").alias(f) for f in DOC_FIELDS]
    if strict:
        cols.append(F.lit(_NINE_KEYS).alias("_keys"))
    return docs.filter(F.col("index_name") == index_name).select("doc_id", *cols)


def expected_documents(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Expected-file lines as nine texts, with ``line_no``.

    In strict mode the line's own key set travels along, so a line with an
    extra or a missing field can never equal a stored document.
    """
    parsed = lines.select("line_no", F.from_json("value", _LINE_SCHEMA).alias("d"), "value")
    cols = [F.expr(as_written("value", f, f"d.{f}")).alias(f) for f in DOC_FIELDS]
    if strict:
        keys = F.array_join(F.array_sort(F.expr("json_object_keys(value)")), ",")
        cols.append(F.coalesce(keys, F.lit("")).alias("_keys"))
    return parsed.select("line_no", *cols)


def _doc_key(strict: bool) -> list[str]:
    return DOC_FIELDS + (["_keys"] if strict else [])


def copy_counts(actual: DataFrame, expected: DataFrame, strict: bool = False) -> DataFrame:
    """Per distinct document: actualCopies and expectedCopies."""
    key = _doc_key(strict)
    tagged = actual.select(*key, F.lit(1).alias("_a"), F.lit(0).alias("_e")).unionByName(
        expected.select(*key, F.lit(0).alias("_a"), F.lit(1).alias("_e"))
    )
    return tagged.groupBy(*key).agg(
        F.sum("_a").cast("long").alias("actualCopies"), F.sum("_e").cast("long").alias("expectedCopies")
    )


def verification_report(counts: DataFrame) -> DataFrame:
    """One row: counts, matching pairs, missing, unexpected and both verdicts."""
    a, e = F.col("actualCopies"), F.col("expectedCopies")
    zero = F.lit(0).cast("long")
    report = counts.agg(
        F.coalesce(F.sum(a), zero).alias("actualCount"),
        F.coalesce(F.sum(e), zero).alias("expectedCount"),
        F.coalesce(F.sum(a * e), zero).alias("matchingPairs"),
        F.coalesce(F.sum(F.greatest(e - a, zero)), zero).alias("missing"),
        F.coalesce(F.sum(F.greatest(a - e, zero)), zero).alias("unexpected"),
    )
    return report.select(
        "actualCount",
        "expectedCount",
        "matchingPairs",
        "missing",
        "unexpected",
        ((F.col("missing") == 0) & (F.col("unexpected") == 0)).alias("passed"),
        ((F.col("actualCount") == F.col("expectedCount")) & (F.col("matchingPairs") == F.col("actualCount"))).alias(
            "legacyPassed"
        ),
    )


def verify(docs: DataFrame, lines: DataFrame, index_name: str = STREAM_INDEX, strict: bool = False) -> DataFrame:
    return verification_report(
        copy_counts(stored_documents(docs, index_name, strict), expected_documents(lines, strict), strict)
    )


def differences(docs: DataFrame, lines: DataFrame, index_name: str = STREAM_INDEX) -> DataFrame:
    """Distinct documents whose expected and stored copy counts differ."""
    counts = copy_counts(stored_documents(docs, index_name), expected_documents(lines))
    return counts.filter(F.col("actualCopies") != F.col("expectedCopies")).select(
        *DOC_FIELDS, "expectedCopies", "actualCopies"
    )


def matching_pairs(docs: DataFrame, lines: DataFrame, index_name: str = STREAM_INDEX) -> DataFrame:
    """Every (expected line, stored document) pair whose nine texts are equal.

    An equi-join on the nine texts with null-safe equality; the output holds
    exactly the pairs the verifier counts, so its size is matchingPairs.
    """
    actual = stored_documents(docs, index_name).alias("a")
    expected = expected_documents(lines).alias("e")
    cond = [F.col(f"a.{f}").eqNullSafe(F.col(f"e.{f}")) for f in DOC_FIELDS]
    return expected.join(actual, cond, "inner").select(F.col("e.line_no").alias("line_no"), F.col("a.doc_id").alias("doc_id"))


class VerificationFailed(AssertionError):
    """Raised when stored results do not equal the expected file."""


def assert_passed(report: DataFrame) -> DataFrame:
    """Fail the run unless the single-row report says passed."""
    row = report.first()
    if row is None or not row["passed"]:
        raise VerificationFailed(f"stored results differ from the expected file: {row}")
    return report
