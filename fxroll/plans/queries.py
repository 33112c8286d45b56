"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the tables
(``trade_feed``, ``trade_archive``, ``stream_docs``, ``expected_docs``,
``country_locations``, ``load_plans`` as ``<name>.parquet``) and returns a
DataFrame. Streaming queries run their job to completion over the table
(``availableNow``) in a fresh folder under ``spark.checkpoint.dir`` and
return what the job stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxroll.functions.parse import parse_lines
from fxroll.operators import corrections, ledger, loadgen, mapview, market, store_ops, trades, verify
from fxroll.operators.rollup import KEY, PAIRWISE_TAIL, rollup, rollup_by_key
from fxroll.functions.timeparse import floor_seconds, utc_day
from fxroll.schema import ARCHIVE_SCHEMA, BATCH_INDEX, FEED_SCHEMA, STREAM_INDEX
from fxroll.session import run_dir
from fxroll.sources.store import read_set, write_expected_file
from fxroll.sources.tables import read_table, spread, stream_table
from fxroll.streaming.documents import read_revisions, start_batch_revisions, start_document_store
from fxroll.streaming.full_flow import run_full_flow
from fxroll.streaming.load_ramp import run_load_ramp

# Windows whose end is at or before this instant are closed and served from the batch layer.
CORRECTION_CUTOFF = dt.datetime(2026, 5, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "trade_feed"))


def _accepted_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_lines(_feed(spark, tables_dir))
    return parsed.filter(F.col("accepted")).drop("value", "accepted", "reason")


def _feed_as_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "trade_feed", FEED_SCHEMA)


# --- validation -------------------------------------------------------------


def parse_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line with accepted/reason and the eight trade fields."""
    return trades.parse_feed(_feed(spark, tables_dir))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines, unchanged, with their reason."""
    return trades.quarantine(parse_lines(_feed(spark, tables_dir)), ["line_id", "received_at", "value"])


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per reason."""
    return trades.reject_summary(parse_lines(_feed(spark, tables_dir)))


def legacy_amount_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """amountSell kept only when written as an integer token."""
    return trades.legacy_amount_sell(_feed(spark, tables_dir))


def derive_missing_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One missing measure filled from the other two."""
    return trades.derive_missing_measure(_accepted_feed(spark, tables_dir))


def format_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trades in their one-line text form."""
    return trades.format_trades(_accepted_feed(spark, tables_dir))


def off_market_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades whose rate strays by more than 2% from their pair's trades of the five minutes before."""
    return market.off_market_trades(_accepted_feed(spark, tables_dir).dropDuplicates(["line_id"]))


def rate_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, accepted trades whose rate disagrees with their amounts by more than 0.5%."""
    return trades.rate_consistency(_accepted_feed(spark, tables_dir))


# --- roll-ups -----------------------------------------------------------------


def rollup_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted trades per key, with mean and pairwise rate."""
    return rollup_by_key(_accepted_feed(spark, tables_dir))


def pairwise_rate_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise rate per key from the last 64 rates, with the trade count."""
    return rollup_by_key(_accepted_feed(spark, tables_dir), tail=PAIRWISE_TAIL).select(*KEY, "tradeCount", "pairwiseRate")


def rollup_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures per key by placement day."""
    accepted = _accepted_feed(spark, tables_dir).withColumn("day", utc_day(F.col("timePlaced")))
    return rollup(accepted, ["day", *KEY], rate_range=True)


def hourly_country_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapview.hourly_country_flows(_accepted_feed(spark, tables_dir))


def pair_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapview.pair_rate_windows(_accepted_feed(spark, tables_dir))


def country_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily turnover per country in euros."""
    return mapview.country_turnover(_accepted_feed(spark, tables_dir).dropDuplicates(["line_id"]))


def unplaced_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapview.unplaced_countries(_accepted_feed(spark, tables_dir), read_table(spark, tables_dir, "country_locations"))


# --- feed health --------------------------------------------------------------


def _raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as stored; queries that do not parse lines need no extra spreading."""
    return read_table(spark, tables_dir, "trade_feed")


def trade_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete record of all trades from feed and archive, written as a table."""
    work = run_dir(spark, "trade_ledger")
    ledger.write_ledger(_raw_feed(spark, tables_dir), read_table(spark, tables_dir, "trade_archive"), work)
    return ledger.read_ledger(spark, work)


def currency_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sales, purchases and open position of each currency, over the complete record of trades."""
    copies = ledger.count_copies(_raw_feed(spark, tables_dir), read_table(spark, tables_dir, "trade_archive"))
    return ledger.currency_positions(ledger.ledger_trades(ledger.parsed_copies(copies)))


# --- stored results -----------------------------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_docs")


def _expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "expected_docs")


def normalize_stored_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.normalize_documents(_docs(spark, tables_dir))


def duplicate_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.duplicate_groups(_docs(spark, tables_dir))


def result_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.result_totals(_docs(spark, tables_dir))


def browse_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.browse(_docs(spark, tables_dir))


def capped_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_ops.capped_counts(spark, _docs(spark, tables_dir))


def latest_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapview.latest_by_country(_docs(spark, tables_dir), read_table(spark, tables_dir, "country_locations"))


def export_expected_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored streaming documents as expected-file lines; the lines are also written as a text file set."""
    lines = store_ops.expected_lines(_docs(spark, tables_dir))
    write_expected_file(lines, run_dir(spark, "export_expected_file"))
    return lines


# --- verification -------------------------------------------------------------


def verify_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify.verify(_docs(spark, tables_dir), _expected(spark, tables_dir))


def verify_batch_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored batch results against their own expected-results file."""
    return verify.verify(_docs(spark, tables_dir), read_table(spark, tables_dir, "expected_batch_docs"), BATCH_INDEX)


def verify_results_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify.verify(_docs(spark, tables_dir), _expected(spark, tables_dir), strict=True)


def match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify.matching_pairs(_docs(spark, tables_dir), _expected(spark, tables_dir))


def result_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify.differences(_docs(spark, tables_dir), _expected(spark, tables_dir))


# --- five-minute windows and corrections ------------------------------------------


def _stream_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed per-second window sums, computed with the streaming job's transformation."""
    return corrections.stream_window_sums(_accepted_feed(spark, tables_dir))


def _recomputed(spark: SparkSession, tables_dir: str, representative: bool = True) -> DataFrame:
    archive = spread(read_table(spark, tables_dir, "trade_archive"))
    accepted = parse_lines(archive).filter(F.col("accepted"))
    return corrections.recompute(accepted, representative=representative)


def batch_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.recomputed_figures(_recomputed(spark, tables_dir))


def compact_stream_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.compacted_figures(corrections.compact(_stream_sums(spark, tables_dir)))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    compacted = corrections.compact(_stream_sums(spark, tables_dir), count_batches=False)
    return corrections.corrected(compacted, _recomputed(spark, tables_dir, representative=False), CORRECTION_CUTOFF)


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    compacted = corrections.compact(_stream_sums(spark, tables_dir), count_batches=False)
    return corrections.reconcile(compacted, _recomputed(spark, tables_dir, representative=False))


def correction_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served windows that gained more than 1% late trades since the last recomputation."""
    archived = parse_lines(spread(read_table(spark, tables_dir, "trade_archive"))).filter("accepted")
    return corrections.correction_candidates(archived, _accepted_feed(spark, tables_dir), CORRECTION_CUTOFF)


# --- load tests -----------------------------------------------------------------


def expand_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadgen.expand_trades(read_table(spark, tables_dir, "load_plans"))


def randomize_load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load plans' lines with the feed's own mix of trades; they are also written as a text file set."""
    accepted = parse_lines(_feed(spark, tables_dir)).filter("accepted")
    lines = loadgen.random_lines(read_table(spark, tables_dir, "load_plans"), accepted)
    work = run_dir(spark, "randomize_load_lines")
    lines.write.parquet(f"{work}/rows")
    made = spark.read.parquet(f"{work}/rows")
    made.select("value").write.text(f"{work}/lines", lineSep="\n")
    return made


def load_test_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded load-plan lines parsed and rolled up per second and key."""
    lines = loadgen.expand_trades(read_table(spark, tables_dir, "load_plans"))
    return loadgen.load_rollup(parse_lines(lines), ["second", *KEY])


# --- streaming ------------------------------------------------------------------


def latest_second_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the live map: per key the latest second's figures, placed on the map."""
    per_second = rollup(
        _accepted_feed(spark, tables_dir).withColumn("batch_time", floor_seconds(F.col("received_at"), 1)),
        ["batch_time", *KEY],
    )
    return mapview.place(mapview.latest_figures(per_second), read_table(spark, tables_dir, "country_locations"))


def stream_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second roll-up as documents of the result store, written while the feed arrives."""
    work = run_dir(spark, "stream_store_documents")
    start_document_store(_feed_as_stream(spark, tables_dir), f"{work}/store", f"{work}/checkpoint", available_now=True).awaitTermination()
    docs = read_set(spark, f"{work}/store", STREAM_INDEX)
    return docs.select(store_ops.document_start(F.col("doc_id")).alias("batch_time"), *docs.columns)


def batch_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of the five-minute batch figures, hour by hour as the archive landed."""
    work = run_dir(spark, "batch_revisions")
    archive = stream_table(spark, tables_dir, "trade_archive", ARCHIVE_SCHEMA)
    start_batch_revisions(
        archive, f"{work}/store", f"{work}/added", f"{work}/checkpoint", f"{work}/quarantine", available_now=True
    ).awaitTermination()
    return read_revisions(spark, f"{work}/added")


def full_flow_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned load through the streaming and the batch job, with a verdict on both result sets."""
    work = run_dir(spark, "full_flow_check")
    return run_full_flow(spark, read_table(spark, tables_dir, "load_plans"), f"{work}/store", f"{work}/run")[0]


def load_ramp_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded feed sent at 60,000, 70,000 and more lines per second, with a verdict on results and time."""
    work = run_dir(spark, "load_ramp_check")
    return run_load_ramp(spark, _raw_feed(spark, tables_dir), f"{work}/store", f"{work}/run")
