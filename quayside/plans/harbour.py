"""Runnable jobs for running the harbour and its warehouse: visits, delays, berths, ships, forecasts.

Each takes a Spark session and the folder of landed tables. Jobs that write do so into a fresh
run folder under the cluster's shared folder.
"""

from __future__ import annotations

import datetime as _dt
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import estimates, forecast, identities, quality, routes, summaries, validation, vessel_history, vessel_names, visits
from quayside.operators.analytics import DEFAULT_END, DEFAULT_START
from quayside.operators.cleaning import clean_port_calls, type_port_rows
from quayside.operators.sinks import read_stored
from quayside.plans import feeds
from quayside.plans import refresh as R
from quayside.plans.runs import DEFAULT_AS_OF, clean_calls, prepare_session
from quayside.schemas import PORT_KEY
from quayside.session import new_run_dir
from quayside.sources.tables import read_table
from quayside.streaming import board, enrich

log = logging.getLogger(__name__)

CUTS = ("2025-07-01", "2026-01-01")


def _clean_feed_calls(spark: SparkSession, sources: list[DataFrame], columns: list[str]) -> DataFrame:
    """Some columns of the clean calls of several feeds, stored so that later steps don't parse again."""
    path = new_run_dir(spark, "feed-calls")
    clean_port_calls(feeds.aligned_union(sources, "port"), DEFAULT_AS_OF).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def run_build_port_visits(spark: SparkSession, folder: str, gap_hours: float = 24) -> DataFrame:
    """Visits of each vessel, from the calls of every feed."""
    spark = prepare_session(spark)
    columns = ["imo_number", "arrival_time", "departure_time", "terminal"]
    return visits.port_visits(_clean_feed_calls(spark, feeds.all_port_sources(spark, folder), columns), gap_hours)


def run_measure_arrival_delays(spark: SparkSession, folder: str, window_hours: float = 72) -> DataFrame:
    """Announced arrivals of every feed with the actual ones nearest to them."""
    spark = prepare_session(spark)
    columns = ["imo_number", "arrival_time", "status"]
    return visits.arrival_delays(_clean_feed_calls(spark, feeds.all_port_sources(spark, folder), columns), window_hours)


def run_terminal_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return visits.terminal_occupancy(clean_calls(spark, folder))


def run_forecast_terminal_arrivals(spark: SparkSession, folder: str, cutoff: str = "2026-02-01",
                                   horizon: int = 28) -> DataFrame:
    return forecast.terminal_arrivals(clean_calls(spark, folder), cutoff, horizon)


def run_resolve_vessel_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Ships behind the IMO and MMSI numbers of every feed, messages and listing pages included."""
    spark = prepare_session(spark)
    sources = feeds.all_port_sources(spark, folder) + feeds.live_port_sources(spark, folder)
    return identities.vessel_identities(_clean_feed_calls(spark, sources, ["imo_number", "vessel_id"]))


def run_identify_unnumbered_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The ship behind each call without an IMO or MMSI number; how well names tell ships apart is logged."""
    spark = prepare_session(spark)
    sources = feeds.all_port_sources(spark, folder) + feeds.live_port_sources(spark, folder)
    calls = _clean_feed_calls(spark, sources, ["imo_number", "vessel_id", "arrival_time", "departure_time", "status", "vessel_name"])
    log.info("ships found by name alone: %s", vessel_names.measure(calls).first().asDict())
    return vessel_names.identify_unnumbered(calls)


def run_find_usual_routes(spark: SparkSession, folder: str, min_visits: int = 3) -> DataFrame:
    """Routes from terminal to terminal that several visits have in common."""
    spark = prepare_session(spark)
    columns = ["imo_number", "arrival_time", "departure_time", "terminal"]
    return routes.usual_routes(_clean_feed_calls(spark, feeds.all_port_sources(spark, folder), columns), min_visits)


def run_flag_unusual_days(spark: SparkSession, folder: str, factor: float = 3, weeks: int = 8) -> DataFrame:
    return quality.unusual_days(clean_calls(spark, folder), factor, weeks)


def run_estimate_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of every call's terminal, duration and cargo; the calls are also written with gaps filled."""
    estimated, run = estimates.estimate_missing(clean_calls(spark, folder)), new_run_dir(spark, "estimates")
    estimated.write.parquet(posixpath.join(run, "estimated"))
    estimated = spark.read.parquet(posixpath.join(run, "estimated"))
    estimates.fill_missing(estimated).write.parquet(posixpath.join(run, "filled"))
    return estimated.select(*PORT_KEY, *(t.name for t in estimates.TARGETS), *(t.estimate for t in estimates.TARGETS))


def run_predict_departures(spark: SparkSession, folder: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    return estimates.predict_departures(clean_calls(spark, folder), cutoff)


def run_reconcile_port_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Port calls that only one of the two staging stores has, or that differ between them."""
    rows = read_table(prepare_session(spark), folder, "port_rows")
    stores = [type_port_rows(rows.where(F.col("src_file").startswith(f"raw/historical/port_{store}/"))).withColumn("store", F.lit(store)) for store in ("sql", "docs")]
    return quality.store_differences(stores[0].unionByName(stores[1]))


def run_quarantine_port_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write sound and faulty port rows apart; returns the failures per file and rule."""
    spark = prepare_session(spark)
    rows, run = read_table(spark, folder, "port_rows"), new_run_dir(spark, "port-gate")
    checked = validation.split_port_rows(rows, posixpath.join(run, "accepted"), posixpath.join(run, "quarantine"))
    return validation.failures_per_file(checked)


def run_live_vessel_board(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    """The board after the port topic's backlog has been drained."""
    spark = prepare_session(spark)
    run = new_run_dir(spark, "board")
    path = posixpath.join(run, "vessels")
    board.keep_board(spark, path, posixpath.join(run, "_checkpoint"), path=feeds.replayed_topic(spark, folder),
                     files_per_batch=files_per_batch).awaitTermination()
    return board.read_board(spark, path)


def run_enrich_port_stream(spark: SparkSession, folder: str, max_age_hours: int = 24, files_per_batch: int = 4) -> DataFrame:
    """Port messages with the weather at their arrival, after the backlog of both topics."""
    spark = prepare_session(spark)
    run = new_run_dir(spark, "port-weather")
    enrich.enrich_arrivals(spark, run, posixpath.join(run, "_checkpoint"), feeds.replayed_topic(spark, folder),
                           max_age_hours=max_age_hours, files_per_batch=files_per_batch).awaitTermination()
    return enrich.read_enriched(spark, run)


# Warehouse operation


class Stopped(Exception):
    """A refresh broken off on purpose."""


def run_refresh_all_feeds(spark: SparkSession, folder: str, as_of: object = DEFAULT_AS_OF) -> DataFrame:
    """Facts of a warehouse filled from every feed."""
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "all-feeds"))
    feeds.refresh_from(spark, lake, folder, as_of=as_of)
    return R.read_star(spark, lake).fact


def _refresh_by_period(spark: SparkSession, folder: str, cuts: tuple[str, ...], stop: tuple[int, str] | None,
                       daily: tuple[str, ...] = ()) -> R.Lake:
    """A lake after one refresh per landing period, each taking only what landed since the last.

    `cuts` are the days on which a new period starts. `stop` names a run (from 0) and the step
    after which it breaks off; it is then repeated with a later load time.
    """
    spark = prepare_session(spark)
    port, weather = (read_table(spark, folder, name) for name in ("port_rows", "weather_rows"))
    lake = R.Lake(new_run_dir(spark, "new-landings"))

    def break_off(step: str) -> None:
        if step == stop[1]:
            raise Stopped(step)

    for number, before in enumerate([*sorted(cuts), None]):
        as_of = R.fixed_as_of(before or DEFAULT_AS_OF)
        if stop and number == stop[0]:
            try:
                R.refresh_new_landings(spark, port, weather, lake, as_of, before, break_off, daily)
            except Stopped:
                as_of += _dt.timedelta(hours=12)
        R.refresh_new_landings(spark, port, weather, lake, as_of, before, daily=daily)
    return lake


def run_refresh_new_landings(spark: SparkSession, folder: str, cuts: tuple[str, ...] = CUTS,
                             stop: tuple[int, str] | None = (1, "cleaned")) -> DataFrame:
    """Facts after successive refreshes, one of them stopped and repeated."""
    return R.read_star(spark, _refresh_by_period(spark, folder, cuts, stop)).fact.drop("created_at")


def run_maintain_daily_totals(spark: SparkSession, folder: str, cuts: tuple[str, ...] = CUTS,
                              stop: tuple[int, str] | None = (1, "cleaned")) -> DataFrame:
    """Totals per day and terminal, vessel and traffic type, as successive refreshes leave them."""
    lake = _refresh_by_period(spark, folder, cuts, stop, ("daily_totals",))
    return read_stored(spark, lake.table("daily_totals"), summaries.DAILY_TOTALS_SCHEMA)


def run_terminal_service_levels(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Delays, durations and vessels of each terminal over a range, from stored daily sketches."""
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "service-levels"))
    R.refresh_warehouse(spark, read_table(spark, folder, "port_rows"), read_table(spark, folder, "weather_rows"),
                        lake, DEFAULT_AS_OF, daily=("terminal_days",))
    days = read_stored(spark, lake.table("terminal_days"), summaries.TERMINAL_DAYS_SCHEMA)
    return summaries.service_levels(days, R.read_star(spark, lake).dim_terminal, start, end)


def _lake_with_history(spark: SparkSession, folder: str) -> tuple[R.Lake, DataFrame]:
    """A lake refreshed from port rows, and its vessels as they were over time."""
    lake = R.Lake(new_run_dir(spark, "vessel-history"))
    R.refresh_warehouse(spark, read_table(spark, folder, "port_rows"), None, lake, DEFAULT_AS_OF, vessel_history=True)
    return lake, read_stored(spark, lake.table("dim_vessel_history"), vessel_history.HISTORY_SCHEMA)


def run_load_vessel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's name, type and flag with the period in which they held."""
    return _lake_with_history(prepare_session(spark), folder)[1].drop("period_key", "vessel_group")


def run_top_vessels_by_period(spark: SparkSession, folder: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The busiest vessels of a range under the names they bore then."""
    lake, history = _lake_with_history(prepare_session(spark), folder)
    events = read_stored(spark, lake.table("event_vessel_periods"), vessel_history.EVENT_PERIODS_SCHEMA)
    return vessel_history.top_vessels(R.read_star(spark, lake).fact, events, history, start, end)


def run_reset_warehouse(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Fill a warehouse from the landed rows, then empty its tables; returns their rows and columns."""
    spark = prepare_session(spark)
    lake = R.Lake(new_run_dir(spark, "reset"))
    R.refresh_warehouse(spark, read_table(spark, folder, "port_rows"), read_table(spark, folder, "weather_rows"),
                        lake, DEFAULT_AS_OF)
    return R.reset_warehouse(spark, lake, tables)
