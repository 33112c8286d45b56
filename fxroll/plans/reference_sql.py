"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the input tables as views under their own names and is
used by the tests to check the Spark query of the same name. Times are
returned as UTC timestamps without zone.
"""

from __future__ import annotations

_ARCHIVE_HOUR = (
    "strptime(regexp_extract(file_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' || "
    "regexp_extract(file_path, 'hr=([0-9]{1,2})', 1), '%Y-%m-%d %H')"
)
_FEED_HOUR = "date_trunc('hour', CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP))"

REPLAYED_LINES = """
SELECT line_id, count(*) AS deliveries, min(CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS received_at
FROM trade_feed GROUP BY line_id HAVING count(*) >= 2
"""

FEED_AND_ARCHIVE_LINES_PER_HOUR = f"""
WITH f AS (SELECT {_FEED_HOUR} AS hour_start, count(DISTINCT line_id) AS feed_lines FROM trade_feed GROUP BY 1),
     a AS (SELECT {_ARCHIVE_HOUR} AS hour_start, count(*) AS archive_lines FROM trade_archive GROUP BY 1)
SELECT coalesce(f.hour_start, a.hour_start) AS hour_start,
       coalesce(feed_lines, 0) AS feed_lines,
       coalesce(archive_lines, 0) AS archive_lines,
       greatest(coalesce(archive_lines, 0) - coalesce(feed_lines, 0), 0) AS missing_on_feed
FROM f FULL OUTER JOIN a ON f.hour_start = a.hour_start
WHERE coalesce(feed_lines, 0) > 0 OR coalesce(archive_lines, 0) > 0
"""

ARCHIVED_LINES_MISSING_FROM_FEED = f"""
WITH f AS (SELECT {_FEED_HOUR} AS hour_start, value, count(DISTINCT line_id) AS feedCopies FROM trade_feed GROUP BY 1, 2),
     a AS (SELECT {_ARCHIVE_HOUR} AS hour_start, value, count(*) AS archiveCopies FROM trade_archive GROUP BY 1, 2)
SELECT a.hour_start, a.value, a.archiveCopies, coalesce(f.feedCopies, 0) AS feedCopies
FROM a LEFT JOIN f ON a.hour_start = f.hour_start AND a.value = f.value
WHERE a.archiveCopies > coalesce(f.feedCopies, 0)
"""

TYPED_STORED_DOCUMENTS = """
SELECT doc_id, index_name, userId, originatingCountry, currencyFrom, currencyTo,
       TRY_CAST(amountSell AS DOUBLE) AS amountSell, TRY_CAST(amountBuy AS DOUBLE) AS amountBuy,
       TRY_CAST(rate AS DOUBLE) AS rate,
       make_timestamp(timePlaced * 1000) AS timePlaced, make_timestamp("timestamp" * 1000) AS "timestamp"
FROM stream_docs
"""

_DOC_GROUP = "index_name, userId, originatingCountry, currencyFrom, currencyTo, amountSell, amountBuy, rate, timePlaced, \"timestamp\""

DUPLICATE_DOCUMENT_GROUPS = f"""
SELECT min(doc_id) AS keepDocId, count(*) AS copies, index_name, originatingCountry, currencyFrom, currencyTo, "timestamp"
FROM stream_docs GROUP BY {_DOC_GROUP} HAVING count(*) >= 2
"""

TOTALS_PER_RESULT_SET = """
SELECT index_name, count(*) AS hits,
       CAST(sum(CAST(TRY_CAST(rate AS DOUBLE) AS DECIMAL(38, 12))) AS DOUBLE) AS rateSum,
       CAST(sum(CAST(TRY_CAST(amountBuy AS DOUBLE) AS DECIMAL(38, 12))) AS DOUBLE) AS amountBuySum
FROM stream_docs GROUP BY index_name
"""

FIRST_PAGE_OF_STREAM_RESULTS = """
SELECT * FROM stream_docs WHERE index_name = 'fx_stream_results'
ORDER BY "timestamp" ASC NULLS LAST, doc_id ASC LIMIT 1000
"""

FIRST_PAGE_COUNTS = """
SELECT n.index_name, CAST(least(coalesce(c.n, 0), 1000) AS BIGINT) AS cappedCount
FROM (VALUES ('fx_batch_results'), ('fx_stream_results')) AS n(index_name)
LEFT JOIN (SELECT index_name, count(*) AS n FROM stream_docs GROUP BY index_name) c ON c.index_name = n.index_name
"""

LATEST_STREAM_FIGURE_PER_KEY = """
WITH live AS (
  SELECT *, row_number() OVER (PARTITION BY originatingCountry, currencyFrom, currencyTo
                               ORDER BY "timestamp" DESC, doc_id DESC) AS rn
  FROM stream_docs
  WHERE index_name = 'fx_stream_results' AND originatingCountry IS NOT NULL
    AND currencyFrom IS NOT NULL AND currencyTo IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT l.originatingCountry, l.currencyFrom, l.currencyTo, l.doc_id, l.userId,
       TRY_CAST(l.amountSell AS DOUBLE) AS amountSell, TRY_CAST(l.amountBuy AS DOUBLE) AS amountBuy,
       TRY_CAST(l.rate AS DOUBLE) AS rate, l."timestamp", c.country_name, c.latitude, c.longitude
FROM live l LEFT JOIN country_locations c ON c.country_code = l.originatingCountry
WHERE rn = 1
"""

_ACTUAL_TEXTS = """
SELECT doc_id, userId, originatingCountry, currencyFrom, currencyTo, amountSell, amountBuy, rate,
       CAST(timePlaced AS VARCHAR) AS timePlaced, CAST("timestamp" AS VARCHAR) AS "timestamp"
FROM stream_docs WHERE index_name = 'fx_stream_results'
"""

_EXPECTED_TEXTS = """
SELECT line_no,
       json_extract_string(value, '$.userId') AS userId,
       json_extract_string(value, '$.originatingCountry') AS originatingCountry,
       json_extract_string(value, '$.currencyFrom') AS currencyFrom,
       json_extract_string(value, '$.currencyTo') AS currencyTo,
       json_extract_string(value, '$.amountSell') AS amountSell,
       json_extract_string(value, '$.amountBuy') AS amountBuy,
       json_extract_string(value, '$.rate') AS rate,
       json_extract_string(value, '$.timePlaced') AS timePlaced,
       json_extract_string(value, '$.timestamp') AS "timestamp"
FROM expected_docs
"""

_NINE = 'userId, originatingCountry, currencyFrom, currencyTo, amountSell, amountBuy, rate, timePlaced, "timestamp"'

_COPY_COUNTS = f"""
counts AS (
  SELECT {_NINE}, sum(a) AS actualCopies, sum(e) AS expectedCopies FROM (
    SELECT {_NINE}, 1 AS a, 0 AS e FROM actual
    UNION ALL
    SELECT {_NINE}, 0 AS a, 1 AS e FROM expected) GROUP BY ALL)
"""

VERIFICATION_VERDICT = f"""
WITH actual AS ({_ACTUAL_TEXTS}), expected AS ({_EXPECTED_TEXTS}), {_COPY_COUNTS},
r AS (SELECT CAST(coalesce(sum(actualCopies), 0) AS BIGINT) AS actualCount,
             CAST(coalesce(sum(expectedCopies), 0) AS BIGINT) AS expectedCount,
             CAST(coalesce(sum(actualCopies * expectedCopies), 0) AS BIGINT) AS matchingPairs,
             CAST(coalesce(sum(greatest(expectedCopies - actualCopies, 0)), 0) AS BIGINT) AS missing,
             CAST(coalesce(sum(greatest(actualCopies - expectedCopies, 0)), 0) AS BIGINT) AS unexpected
      FROM counts)
SELECT *, missing = 0 AND unexpected = 0 AS passed,
       actualCount = expectedCount AND matchingPairs = actualCount AS legacyPassed
FROM r
"""

DOCUMENTS_WITH_DIFFERENT_COPY_COUNTS = f"""
WITH actual AS ({_ACTUAL_TEXTS}), expected AS ({_EXPECTED_TEXTS}), {_COPY_COUNTS}
SELECT {_NINE}, CAST(expectedCopies AS BIGINT) AS expectedCopies, CAST(actualCopies AS BIGINT) AS actualCopies
FROM counts WHERE expectedCopies <> actualCopies
"""

MATCHING_LINE_DOCUMENT_PAIRS = f"""
WITH actual AS ({_ACTUAL_TEXTS}), expected AS ({_EXPECTED_TEXTS})
SELECT e.line_no, a.doc_id FROM expected e JOIN actual a
  ON a.userId IS NOT DISTINCT FROM e.userId AND a.originatingCountry IS NOT DISTINCT FROM e.originatingCountry
 AND a.currencyFrom IS NOT DISTINCT FROM e.currencyFrom AND a.currencyTo IS NOT DISTINCT FROM e.currencyTo
 AND a.amountSell IS NOT DISTINCT FROM e.amountSell AND a.amountBuy IS NOT DISTINCT FROM e.amountBuy
 AND a.rate IS NOT DISTINCT FROM e.rate AND a.timePlaced IS NOT DISTINCT FROM e.timePlaced
 AND a."timestamp" IS NOT DISTINCT FROM e."timestamp"
"""

DEDUPLICATED_STORE = f"""
SELECT * FROM stream_docs WHERE doc_id IN (SELECT min(doc_id) FROM stream_docs GROUP BY {_DOC_GROUP})
"""

# Query name -> statement, for the queries these statements describe.
REFERENCE_SQL = {
    "normalize_stored_docs": TYPED_STORED_DOCUMENTS,
    "duplicate_docs": DUPLICATE_DOCUMENT_GROUPS,
    "result_totals": TOTALS_PER_RESULT_SET,
    "browse_results": FIRST_PAGE_OF_STREAM_RESULTS,
    "capped_counts": FIRST_PAGE_COUNTS,
    "latest_by_country": LATEST_STREAM_FIGURE_PER_KEY,
    "verify_results": VERIFICATION_VERDICT,
    "result_differences": DOCUMENTS_WITH_DIFFERENT_COPY_COUNTS,
    "match_results": MATCHING_LINE_DOCUMENT_PAIRS,
    "dedupe_stored_docs": DEDUPLICATED_STORE,
}
