"""One complete record of all trades, and the currency positions that follow from it.

The feed loses lines in outages and the archive misses others, so neither holds
every trade. The record takes, for each arrival hour and line text, as many
copies as the source with more of them has.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxroll.functions.parse import parse_lines
from fxroll.functions.timeparse import floor_seconds
from fxroll.operators.feedhealth import path_hour
from fxroll.operators.rollup import combined, exact_sum, running_sum, total
from fxroll.schema import TRADE_FIELDS
from fxroll.sources.versions import read_table_version, replace_table

#: Copies of one text that one row stands for until they are written out.
BLOCK = 1000


def count_copies(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """How often the feed and the archive hold each line text per arrival hour; a repeated line_id counts once."""
    fed = feed.select("line_id", floor_seconds(F.col("received_at"), 3600).alias("hour_start"), "value").distinct()
    kept = archive.select(path_hour(F.col("file_path")).alias("hour_start"), "value")
    both = fed.select("hour_start", "value", F.lit(1).alias("feed"), F.lit(0).alias("archive")).unionByName(
        kept.select("hour_start", "value", F.lit(0).alias("feed"), F.lit(1).alias("archive")))
    return both.groupBy("hour_start", "value").agg(F.sum("feed").alias("feedCopies"), F.sum("archive").alias("archiveCopies"))


def parsed_copies(copies: DataFrame) -> DataFrame:
    """Each text parsed, in rows that stand for up to ``BLOCK`` copies from ``first_copy`` on.

    The rows are dealt evenly, so the copies of one very frequent text are
    written out by many tasks.
    """
    most = F.greatest("feedCopies", "archiveCopies")
    blocks = copies.select("*", F.explode(F.sequence(F.lit(1), most, F.lit(BLOCK))).alias("first_copy"))
    return parse_lines(blocks.repartition(int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def ledger_trades(parsed: DataFrame) -> DataFrame:
    """One row for each copy of an accepted line, with the source that holds it."""
    last = F.least(F.greatest("feedCopies", "archiveCopies"), F.col("first_copy") + BLOCK - 1)
    copy = parsed.filter("accepted").select("*", F.explode(F.sequence("first_copy", last)).alias("copy_no"))
    source = "CASE WHEN copy_no <= least(feedCopies, archiveCopies) THEN 'both' WHEN feedCopies > archiveCopies THEN 'feed' ELSE 'archive' END"
    return copy.select("hour_start", "value", "copy_no", F.expr(source).alias("source"), *TRADE_FIELDS)


def ledger_rejects(parsed: DataFrame) -> DataFrame:
    """The rejected lines of both sources, unchanged, with their copies in each and the reason."""
    return parsed.filter("NOT accepted AND first_copy = 1").select("hour_start", "value", "feedCopies", "archiveCopies", "reason")


def write_ledger(feed: DataFrame, archive: DataFrame, path: str) -> None:
    """Replace the record below ``path``: typed trades in ``trades``, rejected lines in ``quarantine``."""
    parsed = parsed_copies(count_copies(feed, archive)).persist(StorageLevel.DISK_ONLY)
    replace_table(ledger_rejects(parsed), f"{path}/quarantine")
    replace_table(ledger_trades(parsed), f"{path}/trades")
    parsed.unpersist()


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table_version(spark, f"{path}/trades")


def currency_positions(trades: DataFrame) -> DataFrame:
    """Per placement hour and currency, what customers sold and bought, and the open position so far.

    A trade from a currency to itself counts once. Only one row per hour and
    currency reaches the running sums.
    """
    sides = F.expr(
        "inline(CASE WHEN currencyFrom = currencyTo THEN array(struct(currencyFrom AS currency, amountSell AS sold, amountBuy AS bought)) "
        "ELSE array(struct(currencyFrom AS currency, amountSell AS sold, 0D AS bought), struct(currencyTo AS currency, 0D AS sold, amountBuy AS bought)) END)")
    hourly = trades.select(floor_seconds(F.col("timePlaced"), 3600).alias("hour_start"), sides).groupBy("hour_start", "currency").agg(
        F.count("*").alias("trades"), exact_sum("sold", "_sold"), exact_sum("bought", "_bought"))
    so_far = Window.partitionBy("currency").orderBy("hour_start")
    running = hourly.select("*", running_sum("_sold", so_far).alias("_allSold"), running_sum("_bought", so_far).alias("_allBought"))
    return running.withColumn("_open", combined("_allBought", "_allSold", "-")).select(
        "hour_start", "currency", "trades", total("_sold").alias("sold"), total("_bought").alias("bought"), total("_open").alias("position"))
