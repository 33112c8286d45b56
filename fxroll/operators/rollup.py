"""Roll-ups of accepted trades per key.

Amounts and rates are summed as decimals so totals carry no floating-point
drift; they are returned as doubles. The mean rate is the rate sum over the
trade count (missing rates count as 0.0).

The pairwise rate is the ordered fold ``r = first; r = (r + next) / 2``. Each
step halves the weight of older rates, so only the last rates of a group
matter: the fold over the last ``tail`` rates differs from the full fold by at
most ``2**-(tail-1)`` times the rate spread. Using a bounded tail lets Spark
limit every group to ``tail`` rows on the map side (``WindowGroupLimit``), so a
hot key never has to be gathered into one ordered list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fxroll.schema import KEY

PAIRWISE_TAIL = 64

#: Rates kept where the fold must equal that over all rates: older ones weigh less than 2**-127.
FULL_TAIL = 128

#: The parts of an exact sum, and the types in which two of them are combined.
SUM_PARTS = {"plain": "DECIMAL(37,12)", "fine": "DECIMAL(37,24)", "large": "DECIMAL(37,0)", "rest": "DOUBLE"}


def exact_sum(value: str, name: str) -> Column:
    """The sum of the double column ``value`` as a struct of parts that add without drift.

    ``plain`` takes values with up to 12 decimals, ``fine`` longer fractions
    down to 24 decimals and ``large`` whole numbers from 1e16 to 1e28, each as
    a decimal. Only values that none of them holds go to the double ``rest``.
    The parts merge with :func:`merged_sum`; :func:`total` reads the sum. NaN
    counts as null, and the sum of nulls alone is null.
    """
    plain, fine = f"try_cast({value} AS DECIMAL(28,12))", f"try_cast({value} AS DECIMAL(28,24))"
    size = f"abs({value})"
    # A double has at most 17 digits, so from 1e4 on 12 decimals always do.
    is_plain = f"{size} < 1e16D AND ({size} >= 1e4D OR CAST({plain} AS DOUBLE) = {value})"
    is_fine = f"{size} < 1e4D AND CAST({plain} AS DOUBLE) != {value} AND CAST({fine} AS DOUBLE) = {value}"
    is_large = f"{size} >= 1e16D AND {size} < 1e28D"
    is_rest = f"({size} >= 1e28D AND NOT isnan({value})) OR ({size} < 1e4D AND CAST({plain} AS DOUBLE) != {value} AND CAST({fine} AS DOUBLE) != {value})"
    return F.expr(
        f"struct(sum(CASE WHEN {is_plain} THEN {plain} WHEN {value} IS NOT NULL AND NOT isnan({value}) THEN 0 END) AS plain, "
        f"coalesce(sum(CASE WHEN {is_fine} THEN {fine} END), 0) AS fine, "
        f"coalesce(sum(CASE WHEN {is_large} THEN try_cast({value} AS DECIMAL(28,0)) END), 0) AS large, "
        f"coalesce(sum(CASE WHEN {is_rest} THEN {value} END), 0D) AS rest)"
    ).alias(name)


def merged_sum(name: str) -> Column:
    """Several exact sums of the column ``name`` added up."""
    return F.struct(*[F.sum(f"{name}.{part}").alias(part) for part in SUM_PARTS]).alias(name)


def running_sum(name: str, window: WindowSpec) -> Column:
    """The exact sums of the column ``name`` added up over ``window``."""
    return F.struct(*[F.sum(f"{name}.{part}").over(window).alias(part) for part in SUM_PARTS])


def combined(a: str, b: str, sign: str = "+") -> Column:
    """The exact sum ``a`` plus (or minus) ``b``; a missing one counts as 0."""

    def part(name: str, kind: str) -> str:
        return f"CAST(coalesce({a}.{name}, 0) AS {kind}) {sign} CAST(coalesce({b}.{name}, 0) AS {kind}) AS {name}"

    # One digit less than the sums have, so that the result keeps all decimals.
    return F.expr(f"struct({', '.join(part(name, kind) for name, kind in SUM_PARTS.items())})")


def total(name: str) -> Column:
    """An exact sum as the nearest double.

    The decimal parts are added as one decimal before they are rounded. Only
    sums that none holds, from 1e14 on with long fractions, are added as doubles.
    """
    parts = [f"try_cast({name}.{part} AS DECIMAL(37,24))" for part in ("plain", "fine", "large")]
    exact = f"try_add(try_cast(try_add({parts[0]}, {parts[1]}) AS DECIMAL(37,24)), {parts[2]})"
    added = " + ".join(f"CAST({name}.{part} AS DOUBLE)" for part in SUM_PARTS)
    return F.expr(
        f"CASE WHEN {name}.rest != 0 THEN {added} WHEN {name}.fine = 0 AND {name}.large = 0 THEN CAST({name}.plain AS DOUBLE) "
        f"ELSE coalesce(CAST({exact} AS DOUBLE), {added}) END"
    )


def measure_aggs(rate_range: bool = False) -> list[Column]:
    """Partial-aggregatable measures: count and exact sums."""
    aggs = [
        F.count(F.lit(1)).alias("tradeCount"),
        exact_sum("amountSell", "_sellSum"),
        exact_sum("amountBuy", "_buySum"),
        exact_sum("rate", "_rateSum"),
    ]
    if rate_range:
        aggs += [F.min("rate").alias("minRate"), F.max("rate").alias("maxRate")]
    return aggs


def representative_agg(order_col: str) -> Column:
    """userId and timePlaced of the group's row with the smallest ``order_col``."""
    return F.min_by(F.struct("userId", "timePlaced"), F.col(order_col)).alias("_rep")


def amounts() -> list[Column]:
    return [
        total("_sellSum").alias("amountSell"),
        total("_buySum").alias("amountBuy"),
    ]


def mean_rate() -> Column:
    return (total("_rateSum") / F.col("tradeCount")).alias("meanRate")


def rate_sum() -> Column:
    return total("_rateSum").alias("rateSum")


def rate_tails(
    trades: DataFrame,
    group_cols: Sequence[str],
    order_col: str = "line_id",
    rate_col: str = "rate",
    tail: int = PAIRWISE_TAIL,
) -> DataFrame:
    """Per group, the last ``tail`` (order, rate) pairs as an ascending array ``_tail``.

    ``row_number() <= tail`` lets Spark cut every group to ``tail`` rows on
    the map side before the shuffle, so the shuffle is bounded by groups, not rows.
    """
    latest_first = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    last = (
        trades.select(*group_cols, order_col, rate_col)
        .withColumn("_rn", F.row_number().over(latest_first))
        .filter(F.col("_rn") <= tail)
    )
    return last.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(rate_col).alias("r")))).alias("_tail")
    )


def fold_tail(tail_col: Column, tail: int = PAIRWISE_TAIL) -> Column:
    """The pairwise fold ``r = first; r = (r + next) / 2`` over an ascending tail array."""
    return F.aggregate(F.slice(tail_col, 2, tail), tail_col[0]["r"], lambda acc, x: (acc + x["r"]) / 2)


def merge_tails(tails: Column, tail: int = PAIRWISE_TAIL) -> Column:
    """Combine tail arrays of several parts of a group into the group's last ``tail`` pairs."""
    merged = F.array_sort(F.flatten(tails))
    return F.slice(merged, F.greatest(F.size(merged) - F.lit(tail) + 1, F.lit(1)), tail)


def pairwise_rate(
    trades: DataFrame,
    group_cols: Sequence[str],
    order_col: str = "line_id",
    rate_col: str = "rate",
    tail: int = PAIRWISE_TAIL,
) -> DataFrame:
    """Pairwise-averaged rate per group, folding the last ``tail`` rates in order.

    Groups of at most ``tail`` trades are folded exactly.
    """
    tails = rate_tails(trades, group_cols, order_col, rate_col, tail)
    return tails.select(*group_cols, fold_tail(F.col("_tail"), tail).alias("pairwiseRate"))


def rollup(
    trades: DataFrame,
    group_cols: Sequence[str],
    *,
    order_col: str | None = None,
    rate_range: bool = False,
    with_rate_sum: bool = False,
    with_mean: bool = True,
) -> DataFrame:
    """Count, exact amount sums and rates per group.

    With ``order_col`` the userId and timePlaced of the first trade in that
    order are kept too.
    """
    aggs = measure_aggs(rate_range)
    if order_col is not None:
        aggs.append(representative_agg(order_col))
    grouped = trades.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col("tradeCount")] + amounts()
    if with_rate_sum:
        cols.append(rate_sum())
    if with_mean:
        cols.append(mean_rate())
    if rate_range:
        cols += [F.col("minRate"), F.col("maxRate")]
    if order_col is not None:
        cols += [F.col("_rep.userId").alias("userId"), F.col("_rep.timePlaced").alias("timePlaced")]
    return grouped.select(*cols)


def rollup_by_key(
    trades: DataFrame, order_col: str = "line_id", group_cols: Sequence[str] = tuple(KEY), tail: int = FULL_TAIL
) -> DataFrame:
    """Whole-table roll-up per key with the mean and the pairwise rate.

    Sums and rate tails are both cut down to a few rows per key before their
    shuffle, so what is shuffled grows with the keys and not with the trades,
    and a hot key needs no splitting. The price is a second read of ``trades``.
    """
    return batch_partials(trades, group_cols, order_col, pairwise=True, tail=tail).select(
        *group_cols,
        "tradeCount",
        *amounts(),
        mean_rate(),
        fold_tail(F.col("_tail"), tail).alias("pairwiseRate"),
        F.col("_rep.userId").alias("userId"),
        F.col("_rep.timePlaced").alias("timePlaced"),
    )


def batch_partials(
    accepted: DataFrame, group_cols: Sequence[str], order_col: str = "line_id", pairwise: bool = False, tail: int = PAIRWISE_TAIL
) -> DataFrame:
    """Mergeable per-group partial figures of one micro-batch.

    Decimal sums, the representative trade as ``_rep`` (order, userId,
    timePlaced) and, with ``pairwise``, the rate tail. Parts of one group
    written by different micro-batches merge exactly with :func:`merge_partials`.
    """
    rep = F.min_by(
        F.struct(F.col(order_col).alias("o"), "userId", "timePlaced"), F.col(order_col)
    ).alias("_rep")
    base = accepted.groupBy(*group_cols).agg(*measure_aggs(), rep)
    if not pairwise:
        return base
    return base.join(rate_tails(accepted, group_cols, order_col, tail=tail), list(group_cols), "inner")


def merge_partials(partials: DataFrame, group_cols: Sequence[str], pairwise: bool = False, tail: int = PAIRWISE_TAIL) -> DataFrame:
    """Merge partial figures per group: sums added, earliest representative kept."""
    aggs = [
        F.sum("tradeCount").alias("tradeCount"),
        merged_sum("_sellSum"),
        merged_sum("_buySum"),
        merged_sum("_rateSum"),
        F.min("_rep").alias("_rep"),
    ]
    if pairwise:
        aggs.append(merge_tails(F.collect_list("_tail"), tail).alias("_tail"))
    return partials.groupBy(*group_cols).agg(*aggs)
