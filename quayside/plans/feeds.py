"""Runnable ingestion jobs: feeds, pages, history files, drops, topics and staging copies.

Each takes a Spark session and the folder of landed tables. Jobs that write do so into a fresh
run folder under the cluster's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside import schemas as S
from quayside.functions import columns as C
from quayside.operators import impute
from quayside.operators.cleaning import type_port_rows
from quayside.operators.sinks import ISO_MICROS, export_csv_jsonl, insert_ignore, read_stored
from quayside.plans import refresh as R
from quayside.plans.runs import DEFAULT_AS_OF, clean_calls, prepare_session
from quayside.session import new_run_dir
from quayside.sources import feeds as FD
from quayside.sources import files as FL
from quayside.sources import history as H
from quayside.sources import messages as M
from quayside.sources import pages as PG
from quayside.sources.tables import INPUT_SCHEMAS, read_available, read_table, table_path
from quayside.streaming import landing as L

DEFAULT_RUN_DATE = "2026-03-01"
# Zone of the port named on published sightings.
DEFAULT_PORT_ZONE = "Main Harbour"
SIGHTING_TERMINAL = "Main Terminal"


def _port_raw_frame(df: DataFrame) -> DataFrame:
    """Align any port-call source by name to the landed-row layout (text; absent is null)."""
    cols = []
    for f in S.RAW_PORT_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(C.as_text(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                        else F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _weather_raw_frame(df: DataFrame) -> DataFrame:
    cols = []
    for name in ["src_file", "timestamp", "temperature", "humidity", "condition", "source"]:
        cols.append(C.as_text(name).alias(name) if name in df.columns else F.lit(None).cast("string").alias(name))
    return df.select(*cols)


# Scraped pages


def run_extract_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return PG.extract_sightings(read_table(prepare_session(spark), folder, "scraped_pages"))


def run_build_page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of every page, written as JSON documents with a manifest; returns the snapshots."""
    spark = prepare_session(spark)
    pages = read_table(spark, folder, "scraped_pages")
    snaps = PG.build_snapshots(pages)
    run = new_run_dir(spark, "snapshots")
    PG.write_snapshots(snaps, posixpath.join(run, "snapshots"))
    PG.write_manifest(snaps, posixpath.join(run, "manifest"))
    return snaps.drop("arrivals", "departures")


def run_flatten_page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    spark = prepare_session(spark)
    pages = read_table(spark, folder, "scraped_pages")
    return PG.flatten_snapshots(PG.build_snapshots(pages))


def sighting_messages(sightings: DataFrame, port_zone: str = DEFAULT_PORT_ZONE) -> DataFrame:
    """Port-call messages for sightings; nothing is invented, absent measures stay null."""
    url_tail = F.regexp_extract(F.col("source_url"), r"([^/]*)/*$", 1)
    seven = F.when(url_tail.rlike(r"^[0-9]{7}\z"), url_tail.cast("bigint"))
    imo = F.coalesce(F.col("vessel_mmsi"), seven)
    flag = F.col("flag")
    vessel_type = F.substring_index(F.col("vessel_type"), "\n", -1)
    values = {
        "vessel_id": F.coalesce(imo.cast("string"), F.col("source_url")),
        "vessel_name": F.substring_index(F.col("vessel_name"), "\n", 1),
        "imo_number": imo,
        "flag": F.when((F.coalesce(flag, F.lit("")) == "") | flag.rlike(r"^[0-9]+\z"), F.lit("UNK")).otherwise(flag),
        "vessel_type": vessel_type,
        "arrival_time": F.col("detected_at"),
        "port_zone": F.lit(port_zone),
        "terminal": F.lit(SIGHTING_TERMINAL),
        "pilot_required": F.lit(True),
        "status": F.lit("At Port"),
        "cargo_type": C.cargo_class(vessel_type),
        "delay_minutes": F.lit(0),
        "sealine": F.lit("UNK"),
        "sealine_name": F.lit("Unknown Line"),
        "service_code": F.lit("UNK"),
        "service_name": F.lit("Regular Service"),
        "traffic_type": F.lit("real_time_position"),
    }
    out = [imo.cast("string").alias("msg_key")]
    for f in S.PORT_MESSAGE_SCHEMA.fields:
        out.append(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return sightings.select(*out)


def publish(df: DataFrame, topic: str, target: str | None = None, kafka: dict[str, str] | None = None,
            key: str | None = None) -> None:
    """Publish rows as JSON values to a topic: the broker with `kafka` options, else a file topic."""
    fields = [c for c in df.columns if c != key]
    encoded = M.encode_message(df, fields, F.col(key) if key else None)
    if kafka:
        encoded.write.format("kafka").options(**kafka).option("topic", topic).save()
    else:
        encoded.withColumn("topic", F.lit(topic)).write.mode("append").parquet(target)


def run_publish_sightings(spark: SparkSession, folder: str) -> DataFrame:
    spark = prepare_session(spark)
    msgs = sighting_messages(PG.extract_sightings(read_table(spark, folder, "scraped_pages")))
    publish(msgs, M.PORT_TOPIC, new_run_dir(spark, "topic-port"), key="msg_key")
    return msgs


def run_publish_current_weather(spark: SparkSession, folder: str) -> DataFrame:
    spark = prepare_session(spark)
    readings = FD.current_readings(read_table(spark, folder, "feed_payloads"))
    publish(readings.drop("payload_id"), M.WEATHER_TOPIC, new_run_dir(spark, "topic-weather"))
    return readings


# Saved API responses


def run_collect_schedule_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule items as staged port calls; the staging table is replaced, CSV and JSONL copies kept."""
    spark = prepare_session(spark)
    calls = FD.schedule_calls(read_table(spark, folder, "feed_payloads"))
    run = new_run_dir(spark, "schedule")
    calls.write.mode("overwrite").parquet(posixpath.join(run, "staging"))
    export_csv_jsonl(calls, posixpath.join(run, "csv"), posixpath.join(run, "jsonl"))
    return calls


def run_collect_port_call_feed(spark: SparkSession, folder: str) -> DataFrame:
    spark = prepare_session(spark)
    calls = FD.port_call_feed(read_table(spark, folder, "feed_payloads"))
    calls.write.mode("append").parquet(posixpath.join(new_run_dir(spark, "port-calls"), "staging"))
    return calls


def run_collect_hourly_weather(spark: SparkSession, folder: str) -> DataFrame:
    spark = prepare_session(spark)
    readings = FD.hourly_readings(read_table(spark, folder, "feed_payloads"))
    run = new_run_dir(spark, "hourly")
    readings.write.mode("overwrite").parquet(posixpath.join(run, "staging"))
    export_csv_jsonl(readings, posixpath.join(run, "csv"), posixpath.join(run, "jsonl"))
    return readings


def run_collect_city_weather(spark: SparkSession, folder: str, fallback: bool = False) -> DataFrame:
    return FD.city_readings(read_table(prepare_session(spark), folder, "feed_payloads"), fallback)


# History files


def run_conform_history_files(spark: SparkSession, folder: str) -> DataFrame:
    return H.conform_history(read_table(prepare_session(spark), folder, "history_lines"))


def run_history_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return H.history_manifest(H.conform_history(read_table(prepare_session(spark), folder, "history_lines")))


def run_assign_missing_terminals(spark: SparkSession, folder: str) -> DataFrame:
    return H.assign_terminals(H.conform_history(read_table(prepare_session(spark), folder, "history_lines")))


# File drops


def run_ingest_file_drops(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Records of the dropped files landed as JSON lines; returns the records."""
    spark = prepare_session(spark)
    records = FL.drop_records(read_table(spark, folder, "file_drops"), run_date)
    FL.land_drop_records(records, new_run_dir(spark, "drops"), run_date)
    return records


# Topics


def run_decode_port_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.decode_port_messages(read_table(prepare_session(spark), folder, "topic_messages"))


def run_decode_weather_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.decode_weather_messages(read_table(prepare_session(spark), folder, "topic_messages"))


def replayed_topic(spark: SparkSession, folder: str, most_per_file: int = 500_000) -> str:
    """A saved topic as files in offset order, of which a stream can take some per batch."""
    topic_dir = posixpath.join(new_run_dir(spark, "file-topic"), "messages")
    messages = read_table(spark, folder, "topic_messages")
    L.replay_topic(messages, topic_dir, max(8, -(-messages.count() // most_per_file)))
    return topic_dir


def run_land_port_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the port topic into the raw realtime zone; returns the landed rows."""
    spark = prepare_session(spark)
    topic = replayed_topic(spark, folder)
    run = new_run_dir(spark, "land-port")
    out, ckpt = posixpath.join(run, "port"), posixpath.join(run, "_checkpoint")
    L.land_port_topic(spark, out, ckpt, path=topic, files_per_batch=2).awaitTermination()
    return L.read_landed(spark, out, S.PORT_FIELDS + ["date", "hour"])


def run_land_weather_stream(spark: SparkSession, folder: str) -> DataFrame:
    spark = prepare_session(spark)
    topic = replayed_topic(spark, folder)
    run = new_run_dir(spark, "land-weather")
    out, ckpt = posixpath.join(run, "weather"), posixpath.join(run, "_checkpoint")
    L.land_weather_topic(spark, out, ckpt, path=topic, files_per_batch=2).awaitTermination()
    schema = ("msg_partition INT, msg_offset BIGINT, temperature DOUBLE, humidity INT, condition STRING, "
              "timestamp STRING, source STRING, date STRING, hour INT")
    return spark.read.schema(schema).parquet(out).select(*S.WEATHER_FIELDS, "date", "hour")


def run_restart_port_stream(spark: SparkSession, folder: str, cut_batches: int = 2,
                            interval: str = "1 second") -> DataFrame:
    """Stop the port landing after `cut_batches` micro-batches, restart from the checkpoint.

    The first run is continuous (every `interval`) and is stopped once the cut is committed;
    the second drains the rest from the same checkpoint and output folder.
    """
    spark = prepare_session(spark)
    topic = replayed_topic(spark, folder)
    run = new_run_dir(spark, "restart-port")
    out, ckpt = posixpath.join(run, "port"), posixpath.join(run, "_checkpoint")
    first = L.land_port_topic(spark, out, ckpt, path=topic, drain=False, files_per_batch=1, interval=interval)
    L.run_until(first, cut_batches)
    L.land_port_topic(spark, out, ckpt, path=topic, files_per_batch=1).awaitTermination()
    return L.read_landed(spark, out, ["msg_partition", "msg_offset"] + S.PORT_FIELDS)


def run_archive_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive port messages as JSON lines (at most ten a file); returns the lines with positions.

    The archive holds the message objects only, so positions are recovered by matching the
    archived lines with the topic per partition: the k-th copy of a value in offset order
    pairs with the k-th archived copy, which is exact for repeated values too.
    """
    spark = prepare_session(spark)
    topic = replayed_topic(spark, folder)
    run = new_run_dir(spark, "archive")
    out, ckpt = posixpath.join(run, "archive"), posixpath.join(run, "_checkpoint")
    L.archive_messages(spark, out, ckpt, path=topic, files_per_batch=2).awaitTermination()
    archived = (spark.read.option("recursiveFileLookup", "false").text(out + "/batch=*/msg_partition=*")
                .select(F.regexp_extract(F.col("_metadata.file_path"), r"msg_partition=(-?[0-9]+)", 1)
                        .cast("int").alias("msg_partition"), F.col("value").alias("line")))
    source = read_table(spark, folder, "topic_messages").where(
        (F.col("topic") == M.PORT_TOPIC) & C.is_json_object("value")).withColumn("value", M.one_line(F.col("value")))
    w_src = Window.partitionBy("msg_partition", "value").orderBy("msg_offset")
    w_arc = Window.partitionBy("msg_partition", "line").orderBy(F.lit(1))
    src = source.select("msg_partition", "msg_offset", "value", F.row_number().over(w_src).alias("k"))
    arc = archived.select("msg_partition", "line", F.row_number().over(w_arc).alias("k"))
    return arc.join(src, (arc.msg_partition == src.msg_partition) & (arc.line == src.value) & (arc.k == src.k)) \
        .select(src.msg_partition, src.msg_offset, arc.line)


# Staging loads and exports


def run_insert_new_staged_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-only staging by vessel_id over the table-store snapshots in run-day order."""
    spark = prepare_session(spark)
    rows = read_table(spark, folder, "port_rows")
    prefix = "raw/historical/port_sql/"
    staged = rows.where(F.col("src_file").startswith(prefix)).withColumn(
        "run_day", F.regexp_extract("src_file", r"raw/historical/port_sql/([^/]+)/", 1))
    schema = S.ddl("vessel_id STRING, src_file STRING, arrival_time STRING, departure_time STRING, "
                   "status STRING, terminal STRING, delay_minutes STRING")
    order = ["run_day"] + [c for c in rows.columns if c != "vessel_id"]
    path = posixpath.join(new_run_dir(spark, "staging"), "port_calls")
    insert_ignore(spark, staged, path, "vessel_id", schema, order)
    return spark.read.schema(schema).parquet(path)


def run_export_clean_port(spark: SparkSession, folder: str) -> DataFrame:
    """Export clean calls as CSV and JSON lines; returns the JSON-lines export read back."""
    spark = prepare_session(spark)
    calls = clean_calls(spark, folder)
    run = new_run_dir(spark, "export")
    jsonl = posixpath.join(run, "jsonl")
    if not export_csv_jsonl(calls, posixpath.join(run, "csv"), jsonl):
        return spark.createDataFrame([], S.CLEAN_PORT_SCHEMA)
    return spark.read.schema(S.CLEAN_PORT_SCHEMA).option("timestampFormat", ISO_MICROS).json(jsonl)


def run_snapshot_staging_tables(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Copy the staged port and weather rows of each store to the raw zone as JSON-lines chunks.

    Rows are landed under raw/historical/<store>/<run_date> in files of at most 1,000 records;
    a same-day rerun overwrites that day only. Returns rows landed per store.
    """
    spark = prepare_session(spark)
    port = read_table(spark, folder, "port_rows")
    weather = read_table(spark, folder, "weather_rows")
    store = F.regexp_extract("src_file", r"raw/historical/([^/]+)/", 1)
    root = posixpath.join(new_run_dir(spark, "snapshots"), "raw", "historical")
    for frame, kind in ((port, "port"), (weather, "weather")):
        staged = frame.where(store != "").withColumn("store", store).withColumn(
            "run_date", F.to_date(F.lit(run_date))).drop("src_file")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", 1000).option("ignoreNullFields", "false")
         .partitionBy("store", "run_date").json(posixpath.join(root, kind)))
    landed = [spark.read.text(posixpath.join(root, kind)).groupBy("store", "run_date")
              .agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(kind)) for kind in ("port", "weather")]
    return reduce(DataFrame.unionByName, landed).select(
        "kind", "store", F.col("run_date").cast("date"), F.col("rows").cast("bigint"))


def run_impute_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landed port rows with absent fields filled from seeded ranges and lists."""
    spark = prepare_session(spark)
    typed = type_port_rows(read_table(spark, folder, "port_rows"))
    return impute.impute_fields(typed, impute.PORT_CALL_RULES, keys=typed.columns)


# Cleaning over every feed


def landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table, or an empty one if nothing of it has landed."""
    return read_stored(spark, table_path(folder, name), INPUT_SCHEMAS[name])


def all_port_sources(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> list[DataFrame]:
    payloads = landed_table(spark, folder, "feed_payloads")
    drops = FL.drop_records(landed_table(spark, folder, "file_drops"), run_date)
    return [
        landed_table(spark, folder, "port_rows"),
        H.conform_history(landed_table(spark, folder, "history_lines")),
        FD.schedule_calls(payloads),
        FD.port_call_feed(payloads),
        FL.port_drops(drops),
    ]


def live_port_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Port calls that came as topic messages or were seen on listing pages."""
    return [
        M.decode_port_messages(landed_table(spark, folder, "topic_messages")),
        sighting_messages(PG.extract_sightings(landed_table(spark, folder, "scraped_pages"))),
    ]


def all_weather_sources(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> list[DataFrame]:
    payloads = landed_table(spark, folder, "feed_payloads")
    drops = FL.drop_records(landed_table(spark, folder, "file_drops"), run_date)
    city = FD.city_readings(payloads).withColumn("timestamp", C.instant_text("timestamp"))
    return [
        landed_table(spark, folder, "weather_rows"),
        FD.hourly_readings(payloads),
        FD.current_readings(payloads),
        city,
        M.decode_weather_messages(landed_table(spark, folder, "topic_messages")),
        FL.weather_drops(drops),
    ]


RAW_LAYOUTS = {
    "port": (S.RAW_PORT_SCHEMA, S.PORT_MESSAGE_SCHEMA),
    "weather": (S.RAW_WEATHER_SCHEMA, S.WEATHER_MESSAGE_SCHEMA),
}


def aligned_union(frames: list[DataFrame], feed: str) -> DataFrame | None:
    """Sources of one feed ('port' or 'weather') under the names of its landed rows; None without any."""
    align = {"port": _port_raw_frame, "weather": _weather_raw_frame}[feed]
    return reduce(DataFrame.unionByName, map(align, frames)) if frames else None


def raw_zone_sources(spark: SparkSession, raw: str, feed: str) -> list[DataFrame]:
    """What lies in the raw zone of a feed: snapshots as JSON lines, and rows landed by its stream.

    They are looked for in `<raw>/historical/<feed>` and `<raw>/realtime/<feed>`; either may be absent.
    """
    snapshot, message = RAW_LAYOUTS[feed]
    found = []
    for zone, kind, schema in (("historical", "json", snapshot), ("realtime", "parquet", message)):
        rows = read_available(spark, [(kind, posixpath.join(raw, zone, feed))], schema)
        if rows is not None:
            found.append(rows.withColumn("src_file", F.lit(f"raw/{zone}/{feed}")))
    return found


def refresh_from(spark: SparkSession, lake: R.Lake, landing: str | None = None, raw: str | None = None,
                 as_of: object = None, **keep) -> dict[str, R.StageCounts]:
    """Refresh the warehouse from every feed of a landing folder, from a raw zone, or from both.

    Missing and empty feeds add nothing; if no feed holds data, nothing is written. `keep` names the
    optional tables to make, as `refresh_warehouse` takes them.
    """
    port = all_port_sources(spark, landing) + live_port_sources(spark, landing) if landing else []
    weather = all_weather_sources(spark, landing) if landing else []
    if raw:
        port += raw_zone_sources(spark, raw, "port")
        weather += raw_zone_sources(spark, raw, "weather")
    port_rows, weather_rows = aligned_union(port, "port"), aligned_union(weather, "weather")
    if all(rows is None or rows.isEmpty() for rows in (port_rows, weather_rows)):
        port_rows = weather_rows = None
    return R.refresh_warehouse(spark, port_rows, weather_rows, lake, as_of, **keep)


def run_clean_all_port_feeds(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "clean-all-port"))
    R.clean_port_job(spark, aligned_union(all_port_sources(spark, folder), "port"), lake.clean_port, as_of)
    return R.read_clean_port(spark, lake)


def run_clean_all_weather_feeds(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "clean-all-weather"))
    R.clean_weather_job(spark, aligned_union(all_weather_sources(spark, folder), "weather"), lake.clean_weather, as_of)
    return R.read_clean_weather(spark, lake)
