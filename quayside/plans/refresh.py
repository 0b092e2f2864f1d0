"""The warehouse refresh job and the in-memory star.

Layout under a lake root:

    clean/port                 clean port calls, Parquet partitioned by date
    clean/weather              clean weather readings, Parquet partitioned by date
    warehouse/dim_date         insert-only dimensions (Parquet)
    warehouse/dim_vessel
    warehouse/dim_terminal
    warehouse/dim_weather
    warehouse/fact_port_events facts, Parquet partitioned by date_key
    warehouse/daily_totals     optional: sums per day, partitioned by date_key
    warehouse/terminal_days    optional: sketches per terminal and day, likewise
    warehouse/dim_vessel_history, warehouse/event_vessel_periods
                               optional: vessels as they were, and the period of each fact

A refresh is incremental and safe to rerun. It appends only unseen clean rows, stamping them
with the run's `as_of`. Dimensions take their new members from the rows stamped by this run.
Facts are rebuilt only for the days those rows touch (plus the days whose weather arrived in
this run), and only those date_key partitions are replaced. An immediate rerun stamps nothing,
so it touches nothing. A run that failed part way is completed by the next one, whatever its
`as_of`.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions import columns as C
from quayside.operators import vessel_history as H
from quayside.operators import warehouse as W
from quayside.operators.analytics import Star
from quayside.operators.cleaning import as_of_column, clean_port_calls, clean_weather, source_zone
from quayside.operators.days import listed_days, on_days
from quayside.operators.joins import sized_broadcast
from quayside.operators.sinks import append_new, find_stored, new_rows, read_stored, replace_partitions
from quayside.operators.summaries import DAY_TABLES
from quayside.session import new_run_dir


@dataclass
class Lake:
    root: str

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    @property
    def clean_port(self) -> str:
        return self.path("clean", "port")

    @property
    def clean_weather(self) -> str:
        return self.path("clean", "weather")

    def table(self, name: str) -> str:
        return self.path("warehouse", name)


@dataclass
class StageCounts:
    """Rows per cleaning stage of one feed, measured while the job runs (no extra passes)."""
    feed: str
    counts: dict[str, int] = field(default_factory=dict)
    # Days of the clean zone that the batch falls on; None stands for rows without a day.
    days: list = field(default_factory=list)

    def rows(self) -> list[tuple[str, str, int]]:
        order = ["historical", "realtime", "union", "deduplicated", "inserted"]
        return [(self.feed, stage, int(self.counts.get(stage, 0))) for stage in order]


def fixed_as_of(as_of: object = None) -> _dt.datetime:
    """The run's load time as a naive UTC datetime; now when not given."""
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            return as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).replace("Z", "+00:00")
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return parsed


EMPTY_PROPAGATION_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def stored_candidates(stored: DataFrame, days: list) -> DataFrame:
    """Stored rows that can share a key with the batch: those of the batch's days only.

    A stored copy of a dated row lives in the partition of its own day, so the other partitions
    are pruned at the scan. Port rows with neither time are filed under their load day, so they
    are matched against all stored rows without times, a narrow scan with pushed-down filters.
    """
    pruned = stored.where(on_days(days))
    if "arrival_time" in stored.columns:
        undated = stored.where(F.col("arrival_time").isNull() & F.col("departure_time").isNull())
        pruned = pruned.where(F.col("arrival_time").isNotNull() | F.col("departure_time").isNotNull())
        return pruned.unionByName(undated)
    return pruned


def _clean_job(spark: SparkSession, feed: str, rows: DataFrame, cleaner, zone: str, keys: list[str],
               schema, as_of: _dt.datetime) -> StageCounts:
    zone_col = source_zone("src_file") if "src_file" in rows.columns else F.lit(None)
    read_obs = Observation(f"{feed}_read")
    observed = rows.observe(
        read_obs,
        F.count_if(zone_col == "historical").alias("historical"),
        F.count_if(zone_col == "realtime").alias("realtime"),
        F.count(F.lit(1)).alias("union"),
    )
    dedup_obs, insert_obs = Observation(f"{feed}_dedup"), Observation(f"{feed}_insert")
    cleaned = cleaner(observed, as_of).observe(dedup_obs, F.count(F.lit(1)).alias("deduplicated"))
    zone_rows = find_stored(spark, zone, schema)
    if zone_rows is None:
        # Nothing is stored that a row could repeat, so the batch goes straight to the zone.
        unseen = cleaned
    else:
        # Stored once: its days, and then its unseen rows, are taken from the cleaned batch. Parquet
        # takes a fraction of the room of a checkpoint, and the days need only one of its columns.
        batch = new_run_dir(spark, f"cleaned-{feed}")
        with session_setting(spark, "spark.sql.adaptive.optimizer.excludedRules", EMPTY_PROPAGATION_RULE):
            cleaned.write.parquet(batch)
        cleaned = read_stored(spark, batch, schema)
        days = listed_days(cleaned, "date")
        unseen = new_rows(cleaned, stored_candidates(zone_rows, days), keys)
    fresh = unseen.observe(insert_obs, F.count(F.lit(1)).alias("inserted"))
    # Adaptive execution may replace a branch that turned out empty by an empty relation and so
    # drop its metrics; keep the branches for this write so every stage count is reported.
    with session_setting(spark, "spark.sql.adaptive.optimizer.excludedRules", EMPTY_PROPAGATION_RULE):
        (fresh.hint("rebalance", "date").write.mode("append")
         .option("maxRecordsPerFile", 1_000_000).partitionBy("date").parquet(zone))
    if zone_rows is None:
        days = listed_days(read_stored(spark, zone, schema), "date")
    counts: dict[str, int] = {}
    for obs in (read_obs, dedup_obs, insert_obs):
        counts.update({k: int(v or 0) for k, v in obs.get.items()})
    return StageCounts(feed, counts, days)


def clean_port_job(spark: SparkSession, rows: DataFrame | None, zone: str, as_of: object = None) -> StageCounts:
    """Clean landed port rows and append the unseen ones to the clean zone by date.

    With no input (`rows` None: neither source exists) nothing is written.
    """
    as_of = fixed_as_of(as_of)
    if rows is None:
        return StageCounts("port")
    return _clean_job(spark, "port", rows, clean_port_calls, zone, S.PORT_KEY, S.CLEAN_PORT_SCHEMA, as_of)


def clean_weather_job(spark: SparkSession, rows: DataFrame | None, zone: str, as_of: object = None) -> StageCounts:
    as_of = fixed_as_of(as_of)
    if rows is None:
        return StageCounts("weather")
    return _clean_job(spark, "weather", rows, clean_weather, zone, S.WEATHER_KEY, S.CLEAN_WEATHER_SCHEMA, as_of)


def read_clean_port(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_stored(spark, lake.clean_port, S.CLEAN_PORT_SCHEMA)


def read_clean_weather(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_stored(spark, lake.clean_weather, S.CLEAN_WEATHER_SCHEMA)


def read_star(spark: SparkSession, lake: Lake) -> Star:
    tables = {name: read_stored(spark, lake.table(name), schema) for name, schema in S.STAR_SCHEMAS.items()}
    return Star(tables["dim_date"], tables["dim_vessel"], tables["dim_terminal"], tables["dim_weather"],
                tables["fact_port_events"], stored=True)


def load_dimensions(spark: SparkSession, lake: Lake, calls: DataFrame, readings: DataFrame,
                    operator: str = W.DEFAULT_OPERATOR) -> None:
    """Insert-only loads of the four dimensions from the given calls and readings."""
    builds = {
        "dim_date": W.dim_date(calls),
        "dim_vessel": W.dim_vessel(calls),
        "dim_terminal": W.dim_terminal(calls, operator),
        "dim_weather": W.dim_weather(readings),
    }
    for name, df in builds.items():
        key, schema = W.DIMENSION_KEYS[name]
        append_new(spark, df, lake.table(name), [key], schema)


def touched_days(loaded_calls: DataFrame, loaded_readings: DataFrame) -> list:
    """Days whose facts must be rebuilt: a call or a weather reading of theirs was loaded now.

    None stands for the calls without an event date, which are rebuilt together.
    """
    readings = listed_days(loaded_readings.where("date IS NOT NULL"), "date")
    return [*{*listed_days(loaded_calls, C.event_date()), *readings}]


def calls_on(calls: DataFrame, days: list) -> DataFrame:
    """All clean calls with an event date in `days`; the other partitions of the zone are not read."""
    undated = C.event_date().isNull()
    dated = calls.where(~undated & on_days([d for d in days if d is not None]))
    return dated.unionByName(calls.where(undated)) if None in days else dated


def renew_day_tables(spark: SparkSession, lake: Lake, days: list, wanted: Sequence[str] = ()) -> None:
    """Bring the stored daily figures of `days` in line with the facts.

    Only tables that exist are renewed; those `wanted` are first made, from all facts.
    """
    facts = read_stored(spark, lake.table("fact_port_events"), S.FACT_SCHEMA)
    for name, (build, schema) in DAY_TABLES.items():
        stored = find_stored(spark, lake.table(name), schema)
        if stored is None and name not in wanted:
            continue
        filled = stored is not None and not stored.isEmpty()
        chosen = facts.withColumn("day", C.key_to_date("date_key")).where(on_days(days, "day")) if filled else facts
        replace_partitions(build(chosen), lake.table(name), "date_key")


def renew_vessel_history(spark: SparkSession, lake: Lake, calls: DataFrame, loaded_calls: DataFrame) -> None:
    """Store the periods of all vessels that share a group with a newly loaded one.

    Their periods are worked out from all their calls, so late calls move, split or join stored ones.
    The period of each fact is kept beside them, by event id.
    """
    groups = [r[0] for r in loaded_calls.select(H.vessel_group()).distinct().collect()]
    periods, events = H.history_of(calls.where(H.vessel_group().isin(groups)))
    replace_partitions(periods, lake.table("dim_vessel_history"), "vessel_group")
    replace_partitions(events, lake.table("event_vessel_periods"), "vessel_group")


RUN_SCHEMA = S.ddl("run STRING, as_of TIMESTAMP, finished BOOLEAN, landed_until STRING")


def _record_run(spark: SparkSession, lake: Lake, run: str, as_of: _dt.datetime | None, finished: bool,
                landed_until: str | None = None) -> None:
    spark.createDataFrame([(run, None, finished, landed_until)], RUN_SCHEMA).coalesce(1).withColumn(
        "as_of", F.lit(None).cast("timestamp") if as_of is None else as_of_column(as_of),
    ).write.mode("append").parquet(lake.table("refresh_runs"))


def _unfinished_runs(spark: SparkSession, lake: Lake) -> DataFrame:
    """(run, as_of) of the refreshes that began and never ended, this one among them.

    A reset leaves such a run without `as_of`: everything in the clean zone is to be loaded again.
    """
    runs = read_stored(spark, lake.table("refresh_runs"), RUN_SCHEMA)
    return runs.groupBy("run").agg(F.max("as_of").alias("as_of"), F.max("finished").alias("finished")).where("not finished").drop("finished")


def refresh_warehouse(spark: SparkSession, port_rows: DataFrame | None, weather_rows: DataFrame | None,
                      lake: Lake, as_of: object = None, operator: str = W.DEFAULT_OPERATOR,
                      on_step: Callable[[str], None] | None = None, landed_until: str | None = None,
                      daily: Sequence[str] = (), vessel_history: bool = False) -> dict:
    """Clean both feeds, load the four dimensions, then replace the facts of the touched days.

    A refresh that was stopped left rows in the clean zone that no dimension or fact holds yet; the
    next one loads them too, whatever its `as_of`. Returns the measured stage counts of both
    cleaning steps. Without any input nothing is written. `on_step` is told each finished step:
    'cleaned', 'dimensions', 'facts prepared' and 'facts'. `landed_until` is kept with the finished run.
    `daily` names tables of daily figures to keep beside the facts; once made, every refresh renews them.
    So it does with the names, types and flags of vessels over time, if `vessel_history` was ever set.
    """
    on_step = on_step or (lambda step: None)
    if port_rows is None and weather_rows is None:
        return {"port": StageCounts("port"), "weather": StageCounts("weather")}
    as_of = fixed_as_of(as_of)
    run = uuid.uuid4().hex
    _record_run(spark, lake, run, as_of, finished=False)
    port_counts = clean_port_job(spark, port_rows, lake.clean_port, as_of)
    weather_counts = clean_weather_job(spark, weather_rows, lake.clean_weather, as_of)
    on_step("cleaned")

    calls = read_clean_port(spark, lake)
    readings = read_clean_weather(spark, lake)
    open_runs = _unfinished_runs(spark, lake)
    found = open_runs.collect()
    pending = [row["run"] for row in found]
    if pending == [run]:
        calls_to_load, readings_to_load = calls.where(on_days(port_counts.days)), readings.where(on_days(weather_counts.days))
    else:  # the days of a stopped run are not known, so its stamp is looked up in the whole zone
        calls_to_load, readings_to_load = calls, readings
    if any(row["as_of"] is None for row in found):
        loaded_calls, loaded_readings = calls, readings
    else:
        stamps = sized_broadcast(open_runs.select(F.col("as_of").alias("ingestion_timestamp")).distinct(), 10_000)
        loaded_calls = calls_to_load.join(stamps, "ingestion_timestamp", "left_semi").select(*calls.columns)
        loaded_readings = readings_to_load.join(stamps, "ingestion_timestamp", "left_semi").select(*readings.columns)

    load_dimensions(spark, lake, loaded_calls, loaded_readings, operator)
    on_step("dimensions")
    weather = read_star(spark, lake).dim_weather
    days = touched_days(loaded_calls, loaded_readings)
    batch = calls_on(calls, days)
    facts = W.fact_port_events(batch, weather, as_of)
    on_step("facts prepared")
    if not batch.isEmpty():
        replace_partitions(facts, lake.table("fact_port_events"), "date_key")
    on_step("facts")
    renew_day_tables(spark, lake, days, daily)
    kept = find_stored(spark, lake.table("event_vessel_periods"), H.EVENT_PERIODS_SCHEMA) is not None
    if kept or vessel_history:
        renew_vessel_history(spark, lake, calls, loaded_calls if kept else calls)
    for each in pending:
        _record_run(spark, lake, each, as_of, finished=True, landed_until=landed_until)
    return {"port": port_counts, "weather": weather_counts}


def landing_day(src_file: str = "src_file") -> Column:
    """The first day, as yyyy-MM-dd text, that a landed file's path holds; empty without one."""
    return F.coalesce(F.regexp_extract(src_file, r"[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), F.lit(""))


def refresh_new_landings(spark: SparkSession, port_rows: DataFrame, weather_rows: DataFrame, lake: Lake,
                         as_of: object = None, before: str | None = None,
                         on_step: Callable[[str], None] | None = None, daily: Sequence[str] = ()) -> dict:
    """Refresh with only the rows that landed since the last finished run of this kind.

    Rows that landed on the day `before` or later are left to the next run. Without `before` all
    the rest is read; the next run then starts with the last landing day again, as more may have
    landed on it, and skips what is stored.
    """
    runs = read_stored(spark, lake.table("refresh_runs"), RUN_SCHEMA).where("finished")
    since = runs.agg(F.max("landed_until")).first()[0] or ""
    fresh = [rows.where(landing_day() >= since) for rows in (port_rows, weather_rows)]
    if before is None:
        days = [rows.agg(F.max(landing_day())).first()[0] for rows in fresh]
        until = max(day or since for day in days)
    else:
        fresh, until = [rows.where(landing_day() < before) for rows in fresh], max(before, since)
    return refresh_warehouse(spark, *fresh, lake, as_of, on_step=on_step, landed_until=until, daily=daily)


def lazy_star(port_rows: DataFrame, weather_rows: DataFrame, as_of: object = None,
              operator: str = W.DEFAULT_OPERATOR) -> Star:
    """The star built in memory from landed rows, as one lazy plan that writes nothing."""
    as_of = fixed_as_of(as_of)
    calls = clean_port_calls(port_rows, as_of)
    readings = clean_weather(weather_rows, as_of)
    vessels = W.dim_vessel(calls)
    terminals = W.dim_terminal(calls, operator)
    weather = W.dim_weather(readings)
    fact = W.fact_port_events(calls, weather, as_of, check_sizes=False)
    return Star(W.dim_date(calls), vessels, terminals, weather, fact, stored=False)


def reload_weather_days(spark: SparkSession, readings: DataFrame, path: str, lo: str, hi: str) -> DataFrame:
    """Recompute the stored weather days lo..hi from all readings; keep other stored days.

    Days not stored yet are added. Keys depend only on the date, so they never change. The
    new table is checkpointed to the shared folder before it replaces the old one, so the
    overwrite never reads the files it is deleting.
    """
    stored = read_stored(spark, path, S.DIM_WEATHER_SCHEMA)
    fresh = W.dim_weather(readings)
    window = F.col("date").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    recomputed = fresh.where(window)
    kept = stored.where(~window | F.col("date").isNull())
    added = fresh.where(~window).join(stored.select("date"), "date", "left_anti")
    result = kept.unionByName(recomputed).unionByName(added).checkpoint(eager=True)
    result.coalesce(1).write.mode("overwrite").parquet(path)
    return result


def reset_warehouse(spark: SparkSession, lake: Lake, names: list[str] | None = None) -> DataFrame:
    """Empty the star's tables (all, or the named ones) and create those that are missing.

    Facts refer to every dimension, so emptying one empties them too. The next refresh fills the
    tables again from the whole clean zone. Returns each table's rows before and after, and its
    columns. An unknown name is an error, and nothing is emptied.
    """
    chosen = set(S.STAR_SCHEMAS if names is None else names)
    if unknown := chosen - set(S.STAR_SCHEMAS):
        raise ValueError(f"not a table of the star: {', '.join(sorted(unknown))}")
    if chosen:
        chosen.add("fact_port_events")
        _record_run(spark, lake, uuid.uuid4().hex, None, finished=False)

    def rows(name: str) -> int:
        return read_stored(spark, lake.table(name), S.STAR_SCHEMAS[name]).count()

    if "fact_port_events" in chosen:
        for name, (_, schema) in DAY_TABLES.items():
            if find_stored(spark, lake.table(name), schema) is not None:
                spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date_key").parquet(lake.table(name))

    report = []
    for name, schema in S.STAR_SCHEMAS.items():
        before = rows(name)
        if name in chosen or before == 0:
            writer = spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
            (writer.partitionBy("date_key") if name == "fact_port_events" else writer).parquet(lake.table(name))
        report.append((name, before, rows(name), sorted(schema.fieldNames())))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, column_names array<string>")
