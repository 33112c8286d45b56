"""Verification verdicts on small made-up stores and expected files."""

import pytest

from fxroll.operators import verify
from fxroll.schema import STORE_SCHEMA

# Made-up documents A, B and C for the verification cases.
DOCS = {
    "A": ("u1", "FR", "EUR", "GBP", "10.0", "8.5", "0.85", 1000, 1000),
    "B": ("u2", "DE", "EUR", "USD", "5.0", "5.4", "1.08", 2000, 2000),
    "C": ("u3", "IE", "EUR", "USD", "7.0", "7.6", "1.08", 3000, 3000),
}
FIELDS = ["userId", "originatingCountry", "currencyFrom", "currencyTo", "amountSell", "amountBuy", "rate",
          "timePlaced", "timestamp"]


def line(name, extra=None, bare_times=False):
    d = DOCS[name]
    parts = []
    for f, v in zip(FIELDS, d):
        parts.append(f'"{f}":{v}' if bare_times and f in ("timePlaced", "timestamp") else f'"{f}":"{v}"')
    if extra:
        parts.append(f'"{extra}":"x"')
    return "{" + ",".join(parts) + "}"


def frames(spark, expected, actual):
    docs = spark.createDataFrame(
        [(f"d{i}", "fx_stream_results", *DOCS[n]) for i, n in enumerate(actual)], STORE_SCHEMA
    )
    lines = spark.createDataFrame([(i + 1, v) for i, v in enumerate(expected)], "line_no long, value string")
    return docs, lines


CASES = [
    (["A", "B"], ["B", "A"], True, True),
    ([], [], True, True),
    (["A", "B"], ["A"], False, False),
    (["A", "B"], ["A", "C"], False, False),
    (["A", "B"], ["A", "A"], False, True),
    (["A", "A"], ["A", "A"], True, False),
]


@pytest.mark.parametrize("expected,actual,passed,legacy", CASES)
def test_verdicts(spark, expected, actual, passed, legacy):
    docs, lines = frames(spark, [line(n) for n in expected], actual)
    row = verify.verify(docs, lines).first()
    assert row.passed == passed and row.legacyPassed == legacy
    assert row.actualCount == len(actual) and row.expectedCount == len(expected)


def test_extra_field_ignored_unless_strict(spark):
    docs, lines = frames(spark, [line("A", extra="source")], ["A"])
    assert verify.verify(docs, lines).first().passed
    assert not verify.verify(docs, lines, strict=True).first().passed


def test_unquoted_times_match(spark):
    docs, lines = frames(spark, [line("A", bare_times=True)], ["A"])
    assert verify.verify(docs, lines).first().passed


def test_pairs_and_differences(spark):
    docs, lines = frames(spark, [line("A"), line("A"), line("B")], ["A", "A", "C"])
    assert verify.matching_pairs(docs, lines).count() == 4
    diffs = {(r.userId, r.expectedCopies, r.actualCopies) for r in verify.differences(docs, lines).collect()}
    assert diffs == {("u2", 1, 0), ("u3", 0, 1)}
    report = verify.verify(docs, lines).first()
    assert (report.missing, report.unexpected, report.matchingPairs) == (1, 1, 4)


def test_failing_verdict_raises(spark):
    docs, lines = frames(spark, [line("A")], ["B"])
    with pytest.raises(verify.VerificationFailed):
        verify.assert_passed(verify.verify(docs, lines))


def test_expected_numbers_stay_as_written(spark):
    from fxroll.operators.verify import expected_documents

    # Made-up expected lines.
    lines = spark.createDataFrame([(1, '{"amountBuy": 747.10, "rate": "747.10", "timestamp": 5}')], "line_no int, value string")
    row = expected_documents(lines).first()
    assert (row.amountBuy, row.rate, row.timestamp, row.userId) == ("747.10", "747.10", "5", None)
