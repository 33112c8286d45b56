"""Per-trade transformations of accepted trades and summaries of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.functions.numbers import six_decimals
from fxroll.functions.parse import parse_lines
from fxroll.functions.timeparse import epoch_millis

TRADE_COLUMNS = [
    "line_id",
    "received_at",
    "accepted",
    "reason",
    "userId",
    "originatingCountry",
    "currencyFrom",
    "currencyTo",
    "amountSell",
    "amountBuy",
    "rate",
    "timePlaced",
]


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with its verdict and the eight trade fields."""
    return parse_lines(feed).select(*TRADE_COLUMNS)


def quarantine(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected lines, byte for byte, with their reason."""
    return parsed.filter(~F.col("accepted")).select(*keep, "reason")


def reject_summary(parsed: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Rejected lines per reason, repeats included, and distinct line ids."""
    return (
        parsed.filter(~F.col("accepted"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(id_col).alias("distinct_lines"))
    )


def legacy_amount_sell(feed: DataFrame) -> DataFrame:
    """The legacy reading of amountSell: integer tokens only, else 0.0."""
    parsed = parse_lines(feed, legacy_amount_sell=True)
    return parsed.filter(F.col("accepted")).select("line_id", "amountSell")


def derive_missing_measure(accepted: DataFrame) -> DataFrame:
    """Fill one missing measure from the other two.

    rate = amountBuy / amountSell, amountBuy = amountSell * rate and
    amountSell = amountBuy / rate. A zero divisor leaves the measure at 0.0.
    With none or several missing nothing is derived.
    """
    sell, buy, rate = F.col("amountSell"), F.col("amountBuy"), F.col("rate")
    missing = (
        (~F.col("sellGiven")).cast("int") + (~F.col("buyGiven")).cast("int") + (~F.col("rateGiven")).cast("int")
    )
    one = missing == 1
    fill_rate = one & ~F.col("rateGiven") & (sell != 0)
    fill_buy = one & ~F.col("buyGiven")
    fill_sell = one & ~F.col("sellGiven") & (rate != 0)
    return accepted.select(
        "line_id",
        F.when(fill_sell, buy / rate).otherwise(sell).alias("amountSell"),
        F.when(fill_buy, sell * rate).otherwise(buy).alias("amountBuy"),
        F.when(fill_rate, buy / sell).otherwise(rate).alias("rate"),
        F.when(fill_rate, F.lit("rate"))
        .when(fill_buy, F.lit("amountBuy"))
        .when(fill_sell, F.lit("amountSell"))
        .alias("derived"),
    )


def format_trades(accepted: DataFrame) -> DataFrame:
    """The one-line text form of a trade used in logs and exports."""
    line = F.format_string(
        "userId %s, currencyFrom %s, currencyTo %s, originatingCountry %s, "
        "amountSell %s, amountBuy %s, rate %s, timePlaced %d",
        F.col("userId"),
        F.col("currencyFrom"),
        F.col("currencyTo"),
        F.col("originatingCountry"),
        six_decimals(F.col("amountSell")),
        six_decimals(F.col("amountBuy")),
        six_decimals(F.col("rate")),
        epoch_millis(F.col("timePlaced")),
    )
    return accepted.select("line_id", line.alias("line"))


def rate_consistency(accepted: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per key: trades whose rate disagrees with amountBuy / amountSell by more than ``tolerance`` (relative).

    Trades lacking a measure (0.0) cannot be checked and are counted apart.
    """
    checkable = (F.col("amountSell") != 0) & (F.col("amountBuy") != 0) & (F.col("rate") != 0)
    implied = F.col("amountBuy") / F.col("amountSell")
    off = checkable & (F.abs(implied / F.col("rate") - 1) > tolerance)
    return accepted.groupBy("originatingCountry", "currencyFrom", "currencyTo").agg(
        F.count(F.lit(1)).alias("tradeCount"),
        F.sum((~checkable).cast("long")).alias("unchecked"),
        F.sum(off.cast("long")).alias("inconsistent"),
        F.max(F.when(checkable, F.abs(implied / F.col("rate") - 1))).alias("maxRelativeGap"),
    )
