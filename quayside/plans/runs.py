"""Runnable jobs: each takes a Spark session and the folder of landed tables.

These are the entry points a scheduler calls. Jobs that answer dashboard questions share one
warehouse per (folder, as_of) and session: the first one refreshes it under the cluster's shared
folder (`spark.checkpoint.dir`), later ones read the stored star. Given the root of a lake that is refreshed
elsewhere, they answer from it as it is at that moment. Jobs that demonstrate a write
path (cleaning, exports, day replacement) write into a fresh run folder of their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas as S
from quayside.functions import columns as C
from quayside.operators import analytics as A
from quayside.operators import profiling as P
from quayside.operators import quality as Q
from quayside.operators import warehouse as W
from quayside.operators.sinks import find_stored, read_stored
from quayside.plans import refresh as R
from quayside.session import configure, new_run_dir
from quayside.sources.tables import read_table

log = logging.getLogger(__name__)

# The load time of the packaged runs: the day after the last landed event.
DEFAULT_AS_OF = "2026-03-01 00:00:00"

_warehouses: dict[tuple, R.Lake] = {}
# Stored tables of a refreshed lake, read once per session: the lake is not written again after
# its refresh, so the file listings taken when these DataFrames were created stay valid.
_stored_reads: dict[tuple, object] = {}


def prepare_session(spark: SparkSession) -> SparkSession:
    """The caller's session with the job settings applied (UTC, adaptive execution)."""
    return configure(spark)


def _seasonal_range(as_of: object) -> tuple[str, str]:
    return A.year_ending(as_of)


def stored_lake(spark: SparkSession, folder: str) -> R.Lake | None:
    """The lake whose root `folder` is, if it has been refreshed."""
    lake = R.Lake(folder)
    return None if find_stored(spark, lake.table("fact_port_events"), S.FACT_SCHEMA) is None else lake


def warehouse(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> R.Lake:
    """The lake refreshed from `folder` in this session, refreshing it on first use."""
    spark = prepare_session(spark)
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = spark.conf.get("spark.app.id", "")
    key = (app, folder, str(as_of))
    lake = _warehouses.get(key)
    if lake is None:
        lake = R.Lake(new_run_dir(spark, "warehouse"))
        R.refresh_warehouse(spark, read_table(spark, folder, "port_rows"),
                            read_table(spark, folder, "weather_rows"), lake, as_of)
        _warehouses[key] = lake
    return lake


def _stored(spark: SparkSession, folder: str, as_of: object, what: str, reader):
    """What `reader` gives: of a lake kept by refreshes as it is now, else of one refreshed from landed tables."""
    if (folder, str(as_of)) not in {key[1:] for key in _warehouses} and (kept := stored_lake(spark, folder)):
        return reader(prepare_session(spark), kept)
    lake = warehouse(spark, folder, as_of)
    key = (lake.root, what)
    if key not in _stored_reads:
        _stored_reads[key] = reader(spark, lake)
    return _stored_reads[key]


def star(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> A.Star:
    return _stored(spark, folder, as_of, "star", R.read_star)


def clean_calls(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    return _stored(spark, folder, as_of, "clean_port", R.read_clean_port)


def clean_readings(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    return _stored(spark, folder, as_of, "clean_weather", R.read_clean_weather)


# Cleaning jobs


def run_clean_port_calls(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    """Clean the landed port rows into a fresh clean zone; returns the zone read back."""
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "clean-port"))
    R.clean_port_job(spark, read_table(spark, folder, "port_rows"), lake.clean_port, as_of)
    return R.read_clean_port(spark, lake)


def run_clean_weather(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "clean-weather"))
    R.clean_weather_job(spark, read_table(spark, folder, "weather_rows"), lake.clean_weather, as_of)
    return R.read_clean_weather(spark, lake)


def run_stage_counts(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    """Rows per cleaning stage of both feeds, measured during a first run into empty zones."""
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "stage-counts"))
    port = R.clean_port_job(spark, read_table(spark, folder, "port_rows"), lake.clean_port, as_of)
    weather = R.clean_weather_job(spark, read_table(spark, folder, "weather_rows"), lake.clean_weather, as_of)
    return spark.createDataFrame(port.rows() + weather.rows(), "feed string, stage string, row_count bigint")


def run_call_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return P.time_bounds(clean_calls(spark, folder))


def run_shift_call_times(spark: SparkSession, folder: str, days: int = -40) -> DataFrame:
    """Clean calls moved by `days`; the time bounds before and after are logged."""
    result = P.shift_times(clean_calls(spark, folder), days)
    before, after = result.bounds_before.first(), result.bounds_after.first()
    log.info("call time bounds before the shift: %s", before.asDict())
    log.info("call time bounds after the shift: %s", after.asDict())
    return result.rows


def run_profile_clean_port(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile(clean_calls(spark, folder)).first_rows


def run_distinct_traffic_types(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_values(clean_calls(spark, folder), ["traffic_type"])


def run_recent_port_calls(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF,
                          span: str = "30 days") -> DataFrame:
    return P.recent_calls(clean_calls(spark, folder), as_of, span)


def run_vessel_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.vessel_name_conflicts(clean_calls(spark, folder))


def run_terminal_zone_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.terminal_zone_conflicts(clean_calls(spark, folder))


def run_daily_weather_rollup(spark: SparkSession, folder: str) -> DataFrame:
    daily = W.daily_weather(clean_readings(spark, folder))
    return daily.select("date", F.col("avg_temp").cast("double").alias("avg_temp"),
                        F.col("avg_humidity").cast("double").alias("avg_humidity"), "condition", "readings")


def run_weather_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return P.weather_day_completeness(clean_readings(spark, folder))


# Warehouse jobs


def run_refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact


def run_load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_date


def run_load_dim_vessel(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_vessel


def run_load_dim_terminal(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_terminal


def run_load_dim_weather(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).dim_weather


def run_load_fact_port_events(spark: SparkSession, folder: str) -> DataFrame:
    return star(spark, folder).fact


def run_check_warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_constraints(star(spark, folder))


def run_replace_fact_days(spark: SparkSession, folder: str, lo: str = "2025-11-01", hi: str = "2025-11-30",
                          include_null: bool = True, first: object = DEFAULT_AS_OF,
                          second: object = "2026-03-02 00:00:00") -> DataFrame:
    """Store facts of all calls (as_of `first`), then reload the days lo..hi (as_of `second`)."""
    spark = prepare_session(spark)
    lake = warehouse(spark, folder, first)
    stored_star = R.read_star(spark, lake)
    calls = R.read_clean_port(spark, lake)
    run = R.Lake(new_run_dir(spark, "replace-days"))
    target = run.table("fact_port_events")
    # The stored facts lie together by day already, so they are copied without moving rows between tasks.
    stored_star.fact.write.partitionBy("date_key").parquet(target)
    ev = C.event_date()
    chosen = ev.between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    if include_null:
        chosen = chosen | ev.isNull()
    batch = W.fact_port_events(calls.where(chosen), stored_star.dim_weather, R.fixed_as_of(second))
    from quayside.operators.sinks import replace_partitions

    replace_partitions(batch, target, "date_key")
    return read_stored(spark, target, S.FACT_SCHEMA)


def run_recompute_weather_days(spark: SparkSession, folder: str, cutoff: str = "2025-12-01 00:00:00",
                               lo: str = "2025-11-01", hi: str = "2025-11-30") -> DataFrame:
    """Weather dimension stored from readings before `cutoff`, then days lo..hi recomputed."""
    spark = prepare_session(spark)
    readings = clean_readings(spark, folder)
    run = R.Lake(new_run_dir(spark, "recompute-weather"))
    path = run.table("dim_weather")
    early = readings.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp"))
    W.dim_weather(early).write.parquet(path)
    R.reload_weather_days(spark, readings, path, lo, hi)
    return read_stored(spark, path, S.DIM_WEATHER_SCHEMA)


# Dashboard questions (traffic, performance and weather boards use the fixed default range;
# the seasonal board the year ending at as_of)


def run_total_events(spark, folder):
    return A.total_events(star(spark, folder))


def run_daily_arrivals_departures(spark, folder):
    return A.daily_arrivals_departures(star(spark, folder))


def run_daily_cargo_volume(spark, folder):
    return A.daily_cargo_volume(star(spark, folder))


def run_vessel_type_distribution(spark, folder):
    return A.vessel_type_distribution(star(spark, folder))


def run_daily_average_delay(spark, folder):
    return A.daily_average_delay(star(spark, folder))


def run_top_terminals(spark, folder):
    return A.top_terminals(star(spark, folder))


def run_top_vessels(spark, folder):
    return A.top_vessels(star(spark, folder))


def run_top_flags(spark, folder):
    return A.top_flags(star(spark, folder))


def run_duration_by_terminal(spark, folder):
    return A.duration_by_terminal(star(spark, folder))


def run_daily_events_by_season(spark, folder, as_of=DEFAULT_AS_OF):
    return A.daily_events_by_season(star(spark, folder), *_seasonal_range(as_of))


def run_wet_season_events(spark, folder, as_of=DEFAULT_AS_OF):
    return A.wet_season_events(star(spark, folder), *_seasonal_range(as_of))


def run_dry_season_events(spark, folder, as_of=DEFAULT_AS_OF):
    return A.dry_season_events(star(spark, folder), *_seasonal_range(as_of))


def run_season_distribution(spark, folder, as_of=DEFAULT_AS_OF):
    return A.season_distribution(star(spark, folder), *_seasonal_range(as_of))


def run_cargo_by_season(spark, folder, as_of=DEFAULT_AS_OF):
    return A.cargo_by_season(star(spark, folder), *_seasonal_range(as_of))


def run_monthly_breakdown(spark, folder, as_of=DEFAULT_AS_OF):
    return A.monthly_breakdown(star(spark, folder), *_seasonal_range(as_of))


def run_delay_by_weather(spark, folder):
    return A.delay_by_weather(star(spark, folder))


def run_delay_by_temperature(spark, folder):
    return A.delay_by_temperature(star(spark, folder))


def run_daily_delay_by_season(spark, folder):
    return A.daily_delay_by_season(star(spark, folder))


def run_weather_summary(spark, folder):
    return A.weather_summary(star(spark, folder))


def run_delay_temperature_correlation(spark, folder):
    return A.delay_temperature_correlation(star(spark, folder))


def run_daily_delay_summary(spark, folder):
    return A.daily_delay_summary(star(spark, folder))


def run_daily_events_summary(spark, folder, as_of=DEFAULT_AS_OF):
    return A.daily_events_summary(star(spark, folder), *_seasonal_range(as_of))


def run_daily_delay_season_summary(spark, folder):
    return A.daily_delay_season_summary(star(spark, folder))


def run_latest_daily_events(spark, folder, as_of=DEFAULT_AS_OF):
    return A.latest_daily_events(star(spark, folder), *_seasonal_range(as_of))


def run_season_pivot_events(spark, folder, as_of=DEFAULT_AS_OF):
    return A.season_pivot_events(star(spark, folder), *_seasonal_range(as_of))


def run_season_pivot_delay(spark, folder):
    return A.season_pivot_delay(star(spark, folder))


def run_vessel_type_share(spark, folder):
    return A.vessel_type_share(star(spark, folder))


def run_top_flag_share(spark, folder):
    return A.top_flag_share(star(spark, folder))


def run_season_share(spark, folder, as_of=DEFAULT_AS_OF):
    return A.season_share(star(spark, folder), *_seasonal_range(as_of))


def run_delay_bands_daily(spark, folder):
    return A.delay_bands_daily(star(spark, folder))


def run_weather_delay_bands(spark, folder):
    return A.weather_delay_bands(star(spark, folder))


def run_vessel_turnaround(spark, folder):
    return A.vessel_turnaround(clean_calls(spark, folder))


def run_terminal_daily_load(spark, folder):
    return A.terminal_daily_load(star(spark, folder))


def run_weather_delay_flagship(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF,
                               start: str = A.DEFAULT_START, end: str = A.DEFAULT_END) -> DataFrame:
    """Does weather change port delays? From landed rows to the answer as one lazy plan."""
    spark = prepare_session(spark)
    lazy = R.lazy_star(read_table(spark, folder, "port_rows"), read_table(spark, folder, "weather_rows"), as_of)
    return A.delay_by_weather(lazy, start, end)

