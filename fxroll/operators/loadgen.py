"""Load-test input: one template trade line repeated for each second of a time range.

Expansion is two-staged so no single task holds a whole plan: a plan first
becomes one row per second (skipping seconds whose minute or second is 0 when
asked), those rows are spread over partitions, and only then is each second
fanned out into its identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxroll.functions.timeparse import MONTH_NAMES
from fxroll.operators.rollup import amounts, mean_rate, measure_aggs

# The timePlaced value inside a template: prefix up to the opening quote, the value, the rest.
_TIME_VALUE = r'(?s)^(.*?"timePlaced"\s*:\s*")([^"]*)(".*)$'


def trade_time_text(ts: Column) -> Column:
    """``DD-MON-YY HH:MM:SS`` in UTC with an upper-case English month, e.g. ``04-MAY-26 01:01:01``."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    of_day = F.pmod(secs, F.lit(86400))
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.format_string(
        "%02d-%s-%02d %02d:%02d:%02d",
        F.dayofmonth(day),
        F.element_at(months, F.month(day)),
        F.pmod(F.year(day), F.lit(100)),
        (of_day / 3600).cast("int"),
        F.pmod((of_day / 60).cast("int"), F.lit(60)),
        F.pmod(of_day, F.lit(60)),
    )


def plan_seconds(plans: DataFrame) -> DataFrame:
    """One row per plan and second, honouring ``skip_zero``.

    The template is split around its timePlaced value once per plan, before
    the plan is fanned out into seconds.
    """
    # A plan that ends before it starts has no seconds.
    split = plans.filter("start_time <= end_time").select(
        "plan_id",
        "template",
        "copies_per_second",
        "skip_zero",
        "start_time",
        "end_time",
        F.regexp_extract("template", _TIME_VALUE, 1).alias("_head"),
        F.regexp_extract("template", _TIME_VALUE, 3).alias("_tail"),
        F.col("template").rlike(_TIME_VALUE).alias("_has_time"),
    )
    seconds = split.select(
        "plan_id",
        "template",
        "copies_per_second",
        "skip_zero",
        "_head",
        "_tail",
        "_has_time",
        F.explode(F.sequence(F.col("start_time"), F.col("end_time"), F.expr("INTERVAL 1 SECOND"))).alias("second"),
    )
    secs = F.unix_seconds(F.col("second"))
    zero = (F.pmod(secs, F.lit(60)) == 0) | (F.pmod((secs / 60).cast("long"), F.lit(60)) == 0)
    return seconds.filter(~(F.col("skip_zero") & zero))


def second_lines(plans: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per plan and second: the line for that second and its number of copies."""
    # An explicit count: the seconds are few but each fans out into copies and
    # parsing, so they must not be coalesced into a handful of tasks.
    if not partitions:
        partitions = int(plans.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    per_second = plan_seconds(plans.filter("copies_per_second > 0")).repartition(partitions, "plan_id", "second")
    value = F.when(
        F.col("_has_time"), F.concat(F.col("_head"), trade_time_text(F.col("second")), F.col("_tail"))
    ).otherwise(F.col("template"))
    return per_second.select("plan_id", "second", F.col("copies_per_second").alias("copies"), value.alias("value"))


def expand_trades(plans: DataFrame, partitions: int | None = None) -> DataFrame:
    """plan_id, second, copy_no and the template line with timePlaced set to that second."""
    return second_lines(plans, partitions).select(
        "plan_id",
        "second",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no"),
        "value",
    )


#: Parts in which trades are numbered, each by one task.
_NUMBERED_PARTS = 1024


def random_lines(plans: DataFrame, accepted: DataFrame, seed: int = 42) -> DataFrame:
    """As many lines as the plans ask for, each the text of a random accepted trade placed at that second.

    ``accepted`` holds line_id, received_at and value; every row is equally likely
    each time. Trades are numbered by their content and drawn by a hash of seed,
    plan, second and copy, so the partitioning changes nothing. Without trades
    there are no lines.
    """
    part = F.pmod(F.xxhash64("line_id", "value"), F.lit(_NUMBERED_PARTS)).alias("part")
    trades = accepted.select(part, "line_id", "received_at", "value")
    first, total = [], 0
    for row in trades.groupBy("part").count().orderBy("part").collect():
        first.append((row.part, total))
        total += row["count"]
    place = F.row_number().over(Window.partitionBy("part").orderBy("line_id", "received_at", "value")) - 1
    starts = accepted.sparkSession.createDataFrame(first, "part long, first long")
    numbered = trades.withColumn("place", place).join(starts, "part").select(
        (F.col("first") + F.col("place")).alias("drawn"),
        F.regexp_extract("value", _TIME_VALUE, 1).alias("head"), F.regexp_extract("value", _TIME_VALUE, 3).alias("tail"))
    copies = expand_trades(plans).drop("value")
    chance = F.xxhash64(F.lit(seed), "plan_id", F.unix_seconds("second"), "copy_no")
    drawn = copies.withColumn("drawn", F.pmod(chance, F.lit(max(total, 1)).cast("long")))
    line = F.concat("head", trade_time_text(F.col("second")), "tail")
    return drawn.join(numbered, "drawn").select("plan_id", "second", "copy_no", line.alias("value"))


def load_rollup(parsed_lines: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-second roll-up of the accepted lines among parsed load lines."""
    summed = parsed_lines.filter("accepted").groupBy(*group_cols).agg(*measure_aggs())
    return summed.select(*group_cols, "tradeCount", *amounts(), mean_rate())
