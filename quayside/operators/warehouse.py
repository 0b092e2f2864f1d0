"""Star-schema builders: four dimensions and the port-event fact.

Dimensions are insert-only. Their surrogate keys are hashes of the natural key, so a member gets
the same key in every load and on every cluster without a sequence or a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.dedup import keep_smallest
from quayside.operators.cleaning import as_of_column
from quayside.operators.joins import lookup
from quayside.schemas import (
    DIM_DATE_SCHEMA,
    DIM_TERMINAL_SCHEMA,
    DIM_VESSEL_SCHEMA,
    DIM_WEATHER_SCHEMA,
    FACT_SCHEMA,
    PORT_KEY,
)

# The port authority that operates every terminal.
DEFAULT_OPERATOR = "Port Autonome de Dakar"
# The calendar always covers at least these years.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"
# Bounds used to prove that a day-grain or terminal-grain table is small enough to broadcast.
MAX_CALENDAR_DAYS = 200_000
MAX_TERMINALS = 100_000


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes of a one-column table of dates named `full_date`."""
    d = F.col("full_date")
    return days.select(
        C.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        C.season(d).alias("season"),
    )


def dim_date(calls: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from min(start, first event day) to max(end, last event day).

    The bounds are one global aggregate; the days are generated from that single row, so the
    calendar never depends on how many calls there are, only on the span they cover.
    """
    ev = C.event_date("arrival_time", "departure_time")
    bounds = calls.agg(F.min(ev).alias("lo"), F.max(ev).alias("hi"))
    span = bounds.select(
        F.least(F.to_date(F.lit(start)), F.coalesce("lo", F.to_date(F.lit(start)))).alias("lo"),
        F.greatest(F.to_date(F.lit(end)), F.coalesce("hi", F.to_date(F.lit(end)))).alias("hi"),
    )
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return calendar_rows(days).select(*DIM_DATE_SCHEMA.fieldNames())


def dim_vessel(calls: DataFrame) -> DataFrame:
    """One member per IMO number, attributes from its earliest call (missing times last).

    Ties break by name, type, flag, length, width ascending, nulls last. A vessel that one key
    dominates is reduced on the map side before the shuffle (see keep_smallest).
    """
    base = calls.where(F.col("imo_number").isNotNull()).select(
        "imo_number", C.event_time().alias("event_time"),
        "vessel_name", "vessel_type", "flag", "length", "width")
    best = keep_smallest(base, ["imo_number"],
                         ["event_time", "vessel_name", "vessel_type", "flag", "length", "width"])
    return best.select(
        C.hash_key("imo_number").alias("vessel_key"),
        F.col("imo_number").cast("bigint"),
        "vessel_name", "vessel_type", "flag",
        F.col("length").cast("double"), F.col("width").cast("double"),
        F.lit(None).cast("int").alias("gross_tonnage"),
    )


def dim_terminal(calls: DataFrame, operator: str = DEFAULT_OPERATOR) -> DataFrame:
    """One member per exact terminal text; its zone comes from the earliest call."""
    base = calls.where(F.col("terminal").isNotNull()).select(
        F.col("terminal").alias("terminal_name"), C.event_time().alias("event_time"), "port_zone")
    best = keep_smallest(base, ["terminal_name"], ["event_time", "port_zone"])
    return best.select(
        C.hash_key("terminal_name").alias("terminal_key"),
        "terminal_name", "port_zone", F.lit(operator).alias("operator"),
    )


def daily_weather(readings: DataFrame) -> DataFrame:
    """Per day: exact means of temperature and humidity to 2 places, greatest condition, count.

    The greatest label is taken by code-point order, so one 'Sunny' hour beats any number of
    'Rain' hours. The grouping reduces each input partition to one row per day before the
    shuffle.
    """
    return (
        readings.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            C.exact_mean("temperature").alias("avg_temp"),
            C.exact_mean("humidity").alias("avg_humidity"),
            F.max("condition").alias("condition"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def dim_weather(readings: DataFrame) -> DataFrame:
    """Daily weather member: mean temperature, greatest condition, humidity as an integer.

    Humidity is the 2-place mean rounded half to even to an integer; wind speed is unknown.
    """
    daily = daily_weather(readings)
    return daily.select(
        C.hash_key(F.date_format("date", "yyyy-MM-dd")).alias("weather_key"),
        "date",
        F.col("avg_temp").cast("double").alias("avg_temp_celsius"),
        "condition",
        F.bround("avg_humidity", 0).cast("int").alias("humidity_percent"),
        F.lit(None).cast("double").alias("wind_speed_kmh"),
    )


def event_id(columns: list[str] = PORT_KEY) -> F.Column:
    """MD5 of the deduplication key, each part length-prefixed and times as UTC micro text."""
    parts = []
    for name in columns:
        c = F.col(name)
        if name in ("arrival_time", "departure_time"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        parts.append(c)
    return F.md5(C.text_fields_key(parts))


def fact_port_events(calls: DataFrame, weather: DataFrame, as_of: object = None,
                     check_sizes: bool = True) -> DataFrame:
    """One fact per clean call with its four keys, measures, normalised traffic type and status.

    Every call's vessel and terminal is a member of its dimension, and keys are hashes of the
    natural key, so both are computed in place. Only weather, which a day may lack, is looked up:
    by broadcast after a size check (`check_sizes`, one bounded read of the stored dimension), else
    as Spark chooses, because counting a dimension that is not stored would recompute it.
    """
    ev = C.event_date()
    base = calls.select(
        event_id().alias("event_id"),
        ev.alias("event_date"),
        C.date_key(ev).alias("date_key"),
        F.when(F.col("imo_number").isNotNull(), C.hash_key("imo_number")).alias("vessel_key"),
        F.when(F.col("terminal").isNotNull(), C.hash_key("terminal")).alias("terminal_key"),
        "cargo_volume", "delay_minutes", "operation_duration",
        "traffic_type", "status",
    )
    with_weather = lookup(base, weather.select("date", "weather_key"),
                          "event_date", "date", max_rows=MAX_CALENDAR_DAYS if check_sizes else None)
    return with_weather.select(
        "event_id",
        F.col("date_key").cast("int"),
        "vessel_key",
        "terminal_key",
        F.col("weather_key").cast("bigint"),
        F.col("cargo_volume").cast("bigint"),
        F.col("delay_minutes").try_cast("int"),
        F.col("operation_duration").cast("double").alias("operation_duration_hours"),
        F.btrim(F.lower("traffic_type"), F.lit(" ")).alias("traffic_type"),
        "status",
        as_of_column(as_of).alias("created_at"),
    ).select(*FACT_SCHEMA.fieldNames())


DIMENSION_KEYS = {
    "dim_date": ("date_key", DIM_DATE_SCHEMA),
    "dim_vessel": ("imo_number", DIM_VESSEL_SCHEMA),
    "dim_terminal": ("terminal_name", DIM_TERMINAL_SCHEMA),
    "dim_weather": ("date", DIM_WEATHER_SCHEMA),
}
