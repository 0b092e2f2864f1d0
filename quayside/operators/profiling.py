"""Inspection of the clean zone: bounds, shifts, profiles and lookback windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.cleaning import as_of_column
from quayside.schemas import CLEAN_PORT_COLUMNS, PORT_KEY


def time_bounds(calls: DataFrame) -> DataFrame:
    """Earliest and latest arrival and departure, nulls ignored (one global aggregate)."""
    return calls.agg(
        F.min("arrival_time").alias("earliest_arrival"),
        F.max("arrival_time").alias("latest_arrival"),
        F.min("departure_time").alias("earliest_departure"),
        F.max("departure_time").alias("latest_departure"),
    )


@dataclass
class ShiftResult:
    rows: DataFrame
    bounds_before: DataFrame
    bounds_after: DataFrame


def shift_times(calls: DataFrame, days: int = -40) -> ShiftResult:
    """Move arrival and departure by exactly `days` x 24 hours; nulls stay null.

    A day-time interval keeps the time of day (a date shift would lose it). The bounds before
    and after are returned beside the rows so a caller can log both.
    """
    delta = F.make_dt_interval(F.lit(days))
    shifted = calls.select(
        "vessel_id", "status",
        F.col("arrival_time").alias("old_arrival_time"),
        F.col("departure_time").alias("old_departure_time"),
        (F.col("arrival_time") + delta).alias("arrival_time"),
        (F.col("departure_time") + delta).alias("departure_time"),
    )
    return ShiftResult(shifted, time_bounds(calls), time_bounds(shifted))


def shift_call_times(calls: DataFrame, days: int = -40) -> DataFrame:
    return shift_times(calls, days).rows


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations as stored (exact text, null is a value)."""
    return df.select(*columns).distinct()


@dataclass
class Profile:
    schema: list[tuple[str, str]]
    traffic_types: DataFrame
    first_rows: DataFrame


def profile(calls: DataFrame, n: int = 5) -> Profile:
    """Schema, distinct traffic types, and the first n rows by the clean key (nulls last).

    The first rows are a top-n over the whole zone: each partition keeps its own n best before
    one small merge, so nothing but n rows per partition moves.
    """
    first = calls.orderBy(*[F.asc_nulls_last(k) for k in PORT_KEY]).limit(n)
    return Profile(calls.dtypes, distinct_values(calls, ["traffic_type"]),
                   first.select(*[c for c in CLEAN_PORT_COLUMNS if c in calls.columns]))


def recent_calls(calls: DataFrame, as_of: object, span: str = "30 days") -> DataFrame:
    """Calls whose event time lies in [as_of - span, as_of]; calls without one are dropped.

    The zone is partitioned by the event day, so the window is also applied to `date`
    (widened by a day on each side) to let Spark skip whole partitions at the scan.
    """
    end = as_of_column(as_of)
    start = end - F.expr(f"INTERVAL {span}")
    t = C.event_time()
    pruned = calls.where(F.col("date").between(F.to_date(start) - F.expr("INTERVAL 1 DAY"),
                                               F.to_date(end) + F.expr("INTERVAL 1 DAY")))
    return pruned.where(t.between(start, end))


def weather_day_completeness(readings: DataFrame) -> DataFrame:
    """Per day: readings, distinct hours covered and the covered share of the day's 24 hours.

    Counting hours goes through (day, hour) groups first, so no day's readings are gathered in
    one task. A day whose share is below 1 was frozen into the warehouse while partial if it was
    loaded before its remaining hours arrived.
    """
    dated = readings.where(F.col("date").isNotNull())
    per_hour = dated.groupBy("date", F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_hour.groupBy("date")
        .agg(F.sum("n").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("hours_covered"))
        .withColumn("share_of_day", F.col("hours_covered") / F.lit(24.0))
        .orderBy("date")
    )
