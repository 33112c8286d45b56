"""Figures for the live currency map: positions, latest figures, regional flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.functions.numbers import number_from_text
from fxroll.functions.timeparse import floor_seconds, utc_day
from fxroll.operators.rollup import exact_sum, mean_rate, merged_sum, total
from fxroll.schema import KEY, STREAM_INDEX

LOCATION_COLUMNS = ["country_name", "latitude", "longitude"]


def place(figures: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach the map position of ``originatingCountry``; codes must match exactly.

    Both sides hold one row per key or per country, so the join is between
    two small aggregates and Spark's size-checked broadcast picks the strategy.
    """
    loc = locations.select(F.col("country_code").alias("originatingCountry"), *LOCATION_COLUMNS)
    return figures.join(loc, "originatingCountry", "left")


def latest_by_country(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Latest stored streaming figure per key (largest timestamp, then doc_id), placed on the map."""
    live = docs.filter(
        (F.col("index_name") == STREAM_INDEX)
        & F.col("originatingCountry").isNotNull()
        & F.col("currencyFrom").isNotNull()
        & F.col("currencyTo").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    latest = live.groupBy(*KEY).agg(
        F.max_by(
            F.struct("doc_id", "userId", "amountSell", "amountBuy", "rate", "timestamp"),
            F.struct("timestamp", "doc_id"),
        ).alias("d")
    )
    figures = latest.select(
        *KEY,
        F.col("d.doc_id").alias("doc_id"),
        F.col("d.userId").alias("userId"),
        number_from_text(F.col("d.amountSell")).alias("amountSell"),
        number_from_text(F.col("d.amountBuy")).alias("amountBuy"),
        number_from_text(F.col("d.rate")).alias("rate"),
        F.col("d.timestamp").alias("timestamp"),
    )
    return place(figures, locations)


def unplaced_countries(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """Country values in accepted trades that no location row names exactly."""
    per_country = accepted.groupBy("originatingCountry").agg(
        F.count(F.lit(1)).alias("trades"), F.min("received_at").alias("firstSeen")
    )
    codes = locations.select(F.col("country_code").alias("originatingCountry"))
    return per_country.join(codes, "originatingCountry", "left_anti")


def hourly_country_flows(accepted: DataFrame) -> DataFrame:
    """Amount sold per placement hour, country and sold currency."""
    return (
        accepted.withColumn("hour_start", floor_seconds(F.col("timePlaced"), 3600))
        .groupBy("hour_start", "originatingCountry", "currencyFrom")
        .agg(F.count(F.lit(1)).alias("tradeCount"), exact_sum("amountSell", "_sell"))
        .select("hour_start", "originatingCountry", "currencyFrom", "tradeCount",
                total("_sell").alias("amountSell"))
    )


def pair_rate_windows(accepted: DataFrame, seconds: int = 300) -> DataFrame:
    """Rate range, mean and last rate per currency pair and five-minute window.

    Trades without a rate (rate 0.0) are left out.
    """
    traded = accepted.filter(F.col("rate") != 0).withColumn("window_start", floor_seconds(F.col("timePlaced"), seconds))
    return (
        traded.groupBy("window_start", "currencyFrom", "currencyTo")
        .agg(
            F.count(F.lit(1)).alias("tradeCount"),
            F.min("rate").alias("minRate"),
            F.max("rate").alias("maxRate"),
            exact_sum("rate", "_rateSum"),
            F.max_by("rate", F.struct("timePlaced", "line_id")).alias("lastRate"),
        )
        .select(
            "window_start", "currencyFrom", "currencyTo", "tradeCount", "minRate", "maxRate",
            mean_rate(), "lastRate",
        )
    )


def latest_figures(rollups: DataFrame, time_col: str = "batch_time") -> DataFrame:
    """Per key, the row of the latest ``time_col`` among per-batch roll-ups."""
    latest = rollups.groupBy(*KEY).agg(
        F.max_by(F.struct(time_col, "tradeCount", "amountSell", "amountBuy", "meanRate"), F.col(time_col)).alias("f")
    )
    return latest.select(*KEY, *[F.col(f"f.{c}").alias(c) for c in [time_col, "tradeCount", "amountSell", "amountBuy", "meanRate"]])


def country_turnover(accepted: DataFrame) -> DataFrame:
    """Per placement day and country, what was sold in euros at the day's own rates.

    ``accepted`` holds each feed line once. A currency's rate is what its sales
    for euros brought that day, over all countries. Trades in a currency without
    one are counted as ``unvalued``. Trades are summed per currency first, so
    only a few rows a day and country meet the rates.
    """
    to_euro = "currencyTo = 'EUR' AND amountSell > 0 AND amountBuy > 0"
    marked = accepted.select(
        utc_day(F.col("timePlaced")).alias("day"), "originatingCountry", "currencyFrom", "amountSell",
        F.expr(f"CASE WHEN {to_euro} THEN amountSell END").alias("euroSell"), F.expr(f"CASE WHEN {to_euro} THEN amountBuy END").alias("euroBuy"))
    sums = {"amountSell": "_sold", "euroSell": "_euroSell", "euroBuy": "_euroBuy"}
    sold = marked.groupBy("day", "originatingCountry", "currencyFrom").agg(
        F.count("*").alias("trades"), *[exact_sum(value, name) for value, name in sums.items()])
    rates = sold.groupBy("day", "currencyFrom").agg(merged_sum("_euroSell"), merged_sum("_euroBuy"))
    rates = rates.select("day", "currencyFrom", F.try_divide(total("_euroBuy"), total("_euroSell")).alias("rate"))
    rate = F.when(F.col("currencyFrom") == "EUR", 1.0).otherwise(F.col("rate"))
    valued = sold.join(rates, ["day", "currencyFrom"], "left").select(
        "day", "originatingCountry", "trades", rate.alias("rate"), (total("_sold") * rate).alias("euros"))
    turnover = valued.groupBy("day", "originatingCountry").agg(
        F.sum("trades").alias("tradeCount"), F.sum(F.when(F.col("rate").isNull(), F.col("trades")).otherwise(0)).alias("unvalued"),
        exact_sum("euros", "_euros"))
    return turnover.select("day", "originatingCountry", "tradeCount", "unvalued", total("_euros").alias("turnoverEur"))
