"""Forecast of daily arrivals per terminal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days of history a forecast looks back on, and the age at which a day counts half.
HISTORY_DAYS = 365
HALF_LIFE_DAYS = 120
# Arrivals that a weekday must gather before its own pattern outweighs the general mean.
WEEKDAY_PRIOR = 30
# The ways to forecast are tried on so many past periods of the forecast's length.
TRIALS = 3


def _forecasts(counts: DataFrame, start: Column, horizon: int) -> DataFrame:
    """Rows (terminal, day, way, predicted) for the days from `start` on, by every way to forecast.

    `counts` holds the arrivals of every terminal and day, days without any included.
    """
    age = F.date_diff(start, F.col("day"))
    weight = F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)
    on = lambda n: F.when(F.weekday("day") == n, F.col("arrivals"))
    history = counts.where(age.between(1, HISTORY_DAYS)).groupBy("terminal").agg(
        F.avg("arrivals").alias("mean"), F.median("arrivals").alias("median"), (F.sum(F.col("arrivals") * weight) / F.sum(weight)).alias("level"),
        F.array(*(F.sum(on(n)) for n in range(7))).alias("sums"), F.array(*(F.median(on(n)) for n in range(7))).alias("medians"))
    days = history.withColumn("day", F.explode(F.sequence(start, F.date_add(start, horizon - 1))))
    usual = F.aggregate("sums", F.lit(0).cast("bigint"), lambda a, b: a + b) / 7
    share = (F.get("sums", F.weekday("day")) + WEEKDAY_PRIOR) / (usual + WEEKDAY_PRIOR)
    ways = {"mean": F.col("mean"), "median": F.col("median"), "weekday median": F.get("medians", F.weekday("day")),
            "recent": F.col("level"), "recent by weekday": F.col("level") * share}
    return days.select("terminal", "day", F.inline(F.array(*(F.struct(F.lit(name).alias("way"), value.alias("predicted")) for name, value in ways.items()))))


def terminal_arrivals(calls: DataFrame, cutoff: str = "2026-02-01", horizon: int = 28) -> DataFrame:
    """Expected and actual arrivals per terminal for `horizon` days from `cutoff` on.

    Of several ways to forecast (means and medians, of all days or of the weekday, with or without
    more weight on recent days), the one counts that was nearest to the truth in the last periods
    before `cutoff`. Only arrivals before `cutoff` count for it.
    """
    start = F.to_date(F.lit(cutoff))
    daily = calls.where(F.col("terminal").isNotNull() & F.col("arrival_time").isNotNull()).groupBy(
        "terminal", F.to_date("arrival_time").alias("day")).agg(F.count("*").alias("arrivals")).checkpoint()
    first = F.date_sub(start, HISTORY_DAYS + TRIALS * horizon)
    days = daily.where(F.col("day") < start).select("terminal").distinct().withColumn("day", F.explode(F.sequence(first, F.date_add(start, horizon - 1))))
    counts = days.join(daily, ["terminal", "day"], "left").withColumn("arrivals", F.coalesce("arrivals", F.lit(0))).checkpoint()

    trials = reduce(DataFrame.unionByName, (_forecasts(counts, F.date_sub(start, k * horizon), horizon) for k in range(1, TRIALS + 1)))
    errors = trials.join(counts, ["terminal", "day"]).groupBy("way").agg(F.sum(F.abs(F.col("predicted") - F.col("arrivals"))).alias("error"))
    best = errors.agg(F.min(F.struct(F.round("error", 6), "way")).alias("best")).select("best.way")
    return _forecasts(counts, start, horizon).join(F.broadcast(best), "way").join(counts, ["terminal", "day"]).select(
        "terminal", "day", F.round("predicted", 6).alias("predicted"), F.col("arrivals").cast("bigint").alias("actual"))
