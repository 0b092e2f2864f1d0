"""Port messages with the weather at their arrival, kept right while both topics stream in.

Messages and readings are stored as they come, by day. After each micro-batch the days that a new
message or reading bears on are joined again and replaced, so a reading that comes late, by
however much, still corrects the messages it belongs to.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import schemas as S
from quayside.functions import columns as C
from quayside.operators.days import day_spans, in_spans, listed_days
from quayside.operators.sinks import read_stored, replace_partitions
from quayside.sources.messages import PORT_TOPIC, WEATHER_TOPIC, decode_port_messages, decode_weather_messages
from quayside.streaming.landing import PORT_INTERVAL, read_topic

MESSAGE_DDL = "msg_partition INT, msg_offset BIGINT, vessel_id STRING, arrival_time TIMESTAMP"
WEATHER_DDL = "weather_time TIMESTAMP, temperature DOUBLE, humidity INT, condition STRING"
MESSAGE_SCHEMA = S.ddl(f"{MESSAGE_DDL}, day DATE")
READING_SCHEMA = S.ddl(f"msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, {WEATHER_DDL}, day DATE")
ENRICHED_SCHEMA = S.ddl(f"{MESSAGE_DDL}, {WEATHER_DDL}, day DATE")
WEATHER_FIELDS = ("weather_time", "temperature", "humidity", "condition")


def port_arrivals(messages: DataFrame) -> DataFrame:
    """Position, vessel and arrival of port messages; times that don't parse are null."""
    arrival = C.parse_instant("arrival_time")
    return decode_port_messages(messages).select("msg_partition", "msg_offset", "vessel_id", arrival.alias("arrival_time"), F.to_date(arrival).alias("day"))


def weather_readings(messages: DataFrame) -> DataFrame:
    """Weather messages with a valid time, by position."""
    time = C.parse_instant("timestamp")
    return decode_weather_messages(messages).withColumns({"weather_time": time, "day": F.to_date(time)}).where(
        "weather_time IS NOT NULL").select(*READING_SCHEMA.fieldNames())


def _served_days(max_age: Column) -> Column:
    """The days with arrivals that a reading can belong to."""
    return F.sequence(F.to_date("weather_time"), F.to_date(F.col("weather_time") + max_age))


def with_weather(arrivals: DataFrame, readings: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Each arrival with the last reading up to it that is at most `max_age_hours` older, else nulls.

    Of readings with the same time, the last message counts. A day's readings are brought together
    once and searched by each arrival of the day.
    """
    max_age = F.make_dt_interval(hours=F.lit(max_age_hours))
    last = readings.groupBy("weather_time").agg(F.max(F.struct("msg_time", "msg_partition", "msg_offset", *WEATHER_FIELDS)).alias("last"))
    days = last.select(F.explode(_served_days(max_age)).alias("served"), F.struct(*(F.col(f"last.{f}").alias(f) for f in WEATHER_FIELDS)).alias("reading"))
    days = days.groupBy("served").agg(F.array_sort(F.collect_list("reading")).alias("readings"))
    fitting = F.filter("readings", lambda r: r["weather_time"].between(F.col("arrival_time") - max_age, F.col("arrival_time")))
    joined = arrivals.join(days, F.col("day") == F.col("served"), "left").withColumn("fitting", fitting)
    return joined.select(*arrivals.columns, F.get("fitting", F.size("fitting") - 1).alias("weather")).select(
        *(c for c in arrivals.columns if c != "day"), *(f"weather.{f}" for f in WEATHER_FIELDS), "day")


def enrich_arrivals(spark: SparkSession, out: str, checkpoint: str, path: str | None = None, kafka: dict[str, str] | None = None,
                    max_age_hours: int = 24, drain: bool = True, files_per_batch: int | None = None,
                    interval: str = PORT_INTERVAL) -> StreamingQuery:
    """Keep the port messages under `out` joined with the weather while both topics are read.

    A micro-batch that is repeated after a failure replaces what it stored before, so nothing is lost
    or doubled. `read_enriched` gives the result.
    """
    max_age = F.make_dt_interval(hours=F.lit(max_age_hours))
    stored = {"arrivals": (port_arrivals, MESSAGE_SCHEMA), "readings": (weather_readings, READING_SCHEMA)}

    def attach(batch: DataFrame, batch_id: int) -> None:
        for name, (decode, _) in stored.items():
            (decode(batch).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch").parquet(posixpath.join(out, name)))
        days = {*listed_days(port_arrivals(batch), "day"), *listed_days(weather_readings(batch), F.explode(_served_days(max_age)))}
        spans = day_spans(days)
        arrivals, readings = (read_stored(batch.sparkSession, posixpath.join(out, name), schema) for name, (_, schema) in stored.items())
        touched = arrivals.where(in_spans(spans, "day") | (F.col("day").isNull() if None in days else F.lit(False)))
        serving = readings.where(in_spans([(first - dt.timedelta(hours=max_age_hours + 24), last) for first, last in spans], "day"))
        if not touched.isEmpty():
            replace_partitions(with_weather(touched, serving, max_age_hours), posixpath.join(out, "enriched"), "day")

    topics = [read_topic(spark, topic, path, kafka, files_per_batch) for topic in (PORT_TOPIC, WEATHER_TOPIC)]
    query = topics[0].unionByName(topics[1]).writeStream.foreachBatch(attach).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if drain else query.trigger(processingTime=interval)).start()


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    return read_stored(spark, posixpath.join(out, "enriched"), ENRICHED_SCHEMA).drop("day")
