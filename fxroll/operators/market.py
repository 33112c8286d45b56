"""Trades whose rate strays from how the same currency pair traded just before."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxroll.operators.rollup import exact_sum, running_sum, total
from fxroll.schema import KEY

PAIR = ["currencyFrom", "currencyTo"]
PERIOD = 3600


def market_rates(accepted: DataFrame, seconds: int) -> DataFrame:
    """Per currency pair and second with a trade, the totals of the ``seconds`` before it.

    Trades are summed per second first. The seconds of a pair are then looked at
    in periods of an hour, each with the end of the hour before it, so even the
    busiest pair is spread over many tasks, none with more than a few thousand rows.
    """
    counts = "amountSell > 0 AND amountBuy > 0 AND greatest(amountSell, amountBuy) < double('infinity')"
    placed = accepted.select(
        *PAIR, F.unix_seconds("timePlaced").alias("second"),
        *[F.expr(f"CASE WHEN {counts} THEN {amount} END").alias(name) for amount, name in (("amountSell", "sold"), ("amountBuy", "bought"))])
    summed = placed.groupBy(*PAIR, "second").agg(F.count("sold").alias("n"), exact_sum("sold", "_sold"), exact_sum("bought", "_bought"))
    periods = F.sequence(F.floor(F.col("second") / PERIOD), F.floor((F.col("second") + seconds) / PERIOD))
    before = Window.partitionBy(*PAIR, "period").orderBy("second").rangeBetween(-seconds, -1)
    looked = summed.select("*", F.explode(periods).alias("period")).select(
        *PAIR, "second", "period", F.sum("n").over(before).alias("marketTrades"),
        running_sum("_sold", before).alias("_sold"), running_sum("_bought", before).alias("_bought"))
    return looked.filter((F.col("marketTrades") > 0) & (F.col("period") == F.floor(F.col("second") / PERIOD))).drop("period")


def off_market_trades(accepted: DataFrame, tolerance: str = "0.02", seconds: int = 300) -> DataFrame:
    """Trades whose rate lies more than ``tolerance`` of the market rate above or below it.

    ``accepted`` holds each feed line once. The market rate is what the pair's
    trades of the ``seconds`` before brought, bought by sold, from any country;
    amounts not above 0 and infinite ones stay out of it. Trades without a rate,
    or without a market, are not judged. Doubles find the trades that may stray;
    those are then judged by exact fractions, so a rate right at the limit does not.
    """
    limit = Fraction(tolerance)

    @F.udf("boolean")
    def strays(rate, sold, bought):
        if math.isinf(rate):
            return True
        s, b = sum(map(Fraction, sold)), sum(map(Fraction, bought))
        return abs(Fraction(repr(rate)) * s - b) > limit * b

    market = market_rates(accepted, seconds).withColumn("marketRate", total("_bought") / total("_sold"))
    judged = accepted.filter("rate <> 0").select("line_id", *KEY, "timePlaced", "rate", F.unix_seconds("timePlaced").alias("second"))
    near_limit = F.abs(F.col("rate") - F.col("marketRate")) >= float(limit) * (1 - 1e-6) * F.col("marketRate")
    found = judged.join(market, [*PAIR, "second"]).filter(near_limit).filter(strays("rate", "_sold", "_bought"))
    return found.select("line_id", *KEY, "timePlaced", "rate", "marketRate", "marketTrades")
