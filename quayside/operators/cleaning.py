"""Cleaning: type the landed port and weather rows, stamp, date and deduplicate them.

The landed rows arrive as text from several stores (two staging stores snapshot as JSON lines,
plus the realtime Parquet zone). Each source is typed to one declared schema *before* the union,
so a bad value becomes null in its own column and never fails the job or the union.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.dedup import keep_first, keep_smallest
from quayside.schemas import (
    CLEAN_PORT_COLUMNS,
    CLEAN_WEATHER_COLUMNS,
    PORT_KEY,
    WEATHER_KEY,
)

PORT_TEXT_FIELDS = [
    "vessel_id", "vessel_name", "flag", "vessel_type", "port_zone", "terminal", "status",
    "cargo_type", "weather_condition", "sealine", "sealine_name", "service_code",
    "service_name", "traffic_type",
]
PORT_LONG_FIELDS = ["imo_number", "quay_number", "cargo_volume", "operation_duration", "delay_minutes"]


def as_of_column(as_of: object = None) -> Column:
    """The load time as a timestamp column: an ISO text, a datetime, or now when None."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    elif isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.lit(str(as_of)).cast("timestamp")


def _field(df: DataFrame, name: str) -> Column:
    """A column of the input, or a typed null when the source lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def type_port_rows(rows: DataFrame) -> DataFrame:
    """Cast landed port rows to the clean types, without stamping or deduplicating.

    Times parse as ISO instants to UTC; numeric text truncates toward zero; 'NaN' and other
    non-numbers become null; booleans accept the usual spellings. Missing columns are null.
    """
    out = {}
    for name in PORT_TEXT_FIELDS:
        out[name] = C.as_text(_field(rows, name))
    for name in PORT_LONG_FIELDS:
        out[name] = C.to_long(_field(rows, name))
    out["draft_depth"] = C.to_double(_field(rows, "draft_depth"))
    out["arrival_time"] = C.parse_instant(_field(rows, "arrival_time"))
    out["departure_time"] = C.parse_instant(_field(rows, "departure_time"))
    out["pilot_required"] = C.to_boolean(_field(rows, "pilot_required"))
    out["length"] = C.to_double(_field(rows, "length"))
    out["width"] = C.to_double(_field(rows, "width"))
    typed_cols = [c for c in CLEAN_PORT_COLUMNS if c in out]
    return rows.select(*[out[c].alias(c) for c in typed_cols])


def clean_port_calls(rows: DataFrame | Iterable[DataFrame], as_of: object = None) -> DataFrame:
    """Clean port calls: type each source, union by name, stamp, date and deduplicate.

    One row per (vessel_id, arrival_time, departure_time, status) after parsing, nulls equal;
    the survivor is the smallest by the remaining columns in schema order, nulls last.
    `date` is the UTC day of the arrival, else of the departure, else of `as_of`.
    """
    frames = [rows] if isinstance(rows, DataFrame) else list(rows)
    typed = None
    for frame in frames:
        t = type_port_rows(frame)
        typed = t if typed is None else typed.unionByName(t)
    if typed is None:
        raise ValueError("clean_port_calls needs at least one source")
    stamp = as_of_column(as_of)
    stamped = typed.withColumn("ingestion_timestamp", stamp).withColumn(
        "date", F.to_date(F.coalesce(F.col("arrival_time"), F.col("departure_time"), stamp)))
    order = [c for c in CLEAN_PORT_COLUMNS if c not in PORT_KEY]
    return keep_first(stamped.select(*CLEAN_PORT_COLUMNS), PORT_KEY, order, CLEAN_PORT_COLUMNS)


def type_weather_rows(rows: DataFrame) -> DataFrame:
    """Cast landed weather readings: instant, double temperature, truncated integer humidity."""
    return rows.select(
        C.parse_instant(_field(rows, "timestamp")).alias("timestamp"),
        C.to_double(_field(rows, "temperature")).alias("temperature"),
        C.to_int(_field(rows, "humidity")).alias("humidity"),
        C.as_text(_field(rows, "condition")).alias("condition"),
        C.as_text(_field(rows, "source")).alias("source"),
    )


def clean_weather(rows: DataFrame | Iterable[DataFrame], as_of: object = None) -> DataFrame:
    """Clean readings: one row per parsed instant, whatever the source (all nulls are one group).

    The survivor is the smallest by temperature, humidity, condition, source, nulls last.
    """
    frames = [rows] if isinstance(rows, DataFrame) else list(rows)
    typed = None
    for frame in frames:
        t = type_weather_rows(frame)
        typed = t if typed is None else typed.unionByName(t)
    if typed is None:
        raise ValueError("clean_weather needs at least one source")
    stamped = typed.withColumn("ingestion_timestamp", as_of_column(as_of)).withColumn(
        "date", F.to_date("timestamp"))
    order = ["temperature", "humidity", "condition", "source", "ingestion_timestamp", "date"]
    return keep_smallest(stamped, WEATHER_KEY, order, CLEAN_WEATHER_COLUMNS)


def source_zone(src_file: Column | str = "src_file") -> Column:
    """'historical' or 'realtime' from a landed file path, else null."""
    path = C.col(src_file)
    return (
        F.when(path.rlike(r"(^|/)raw/historical/"), F.lit("historical"))
        .when(path.rlike(r"(^|/)raw/realtime/"), F.lit("realtime"))
    )
