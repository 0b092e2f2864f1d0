"""A hand-computed run from a few landed rows through the warehouse and the dashboards."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quayside.operators import analytics as A
from quayside.operators import profiling as P
from quayside.operators import sinks
from quayside.plans import feeds
from quayside.plans import refresh as R

# Landed rows made up for the test, with one repeat in another layout and one unparsable time.
PORT = [
    ("a", "9000001", "T1", "2025-10-31T08:00:00", None, "Scheduled Arrival", "Arrival", "100", "10"),
    ("a", "9000001", "T1", "2025-10-31 08:00:00", None, "Scheduled Arrival", "Arrival", "100", "10"),
    ("a", "9000001", "T1", None, "2025-11-01T09:00:00Z", "Scheduled Departure", "DEPARTURE", "200", "50"),
    ("b", "9000002", "T2", "2025-11-01T10:00:00", "2025-11-03T10:00:00", "Arrived", None, "300", None),
    ("c", None, None, "2025-11-02T11:00:00", None, "At Port", "real_time_position", "400", "0"),
    ("d", "9000002", "T2", "junk", None, "Anchored", None, "500", "90"),
]
# Each vessel's name, type and flag, and the hours of work of each row above.
VESSELS = {"a": ("Alba", "Tanker", "SN"), "b": ("Bora", "Cargo", "FR"), "c": ("Cora", None, None), "d": ("Bora", "Cargo", "FR")}
HOURS = ["10", "10", "20", "30", "5", None]
WEATHER = [
    ("2025-10-31T06:00", "24.0", "70", "Rain"),
    ("2025-10-31 06:00:00", "24.0", "70", "Rain"),
    ("2025-10-31T12:00", "26.0", "71", "Sunny"),
    ("2025-11-01T06:00", "22.0", "81", "Cloudy"),
    ("2025-11-01T12:00", "23.5", "82", "Rain"),
]
START, END = "2025-10-01", "2025-11-30"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    port = spark.createDataFrame(
        [("raw/historical/port_sql/x.jsonl", *r, *VESSELS[r[0]], hours) for r, hours in zip(PORT, HOURS, strict=True)],
        "src_file string, vessel_id string, imo_number string, terminal string, arrival_time string, "
        "departure_time string, status string, traffic_type string, cargo_volume string, delay_minutes string, "
        "vessel_name string, vessel_type string, flag string, operation_duration string")
    weather = spark.createDataFrame(
        [("raw/historical/weather/x.jsonl",) + r for r in WEATHER],
        "src_file string, timestamp string, temperature string, humidity string, condition string")
    lake = R.Lake(str(tmp_path_factory.mktemp("lake")))
    counts = R.refresh_warehouse(spark, port, weather, lake, "2026-03-01 00:00:00")
    assert counts["port"].counts["deduplicated"] == 5
    assert counts["weather"].counts["deduplicated"] == 4
    return lake


@pytest.fixture(scope="module")
def star(spark, lake):
    return R.read_star(spark, lake)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_weather(star):
    got = {r.date: (r.avg_temp_celsius, r.condition, r.humidity_percent) for r in star.dim_weather.collect()}
    assert got == {dt.date(2025, 10, 31): (25.0, "Sunny", 70), dt.date(2025, 11, 1): (22.75, "Rain", 82)}


def test_fact_keys(star):
    facts = star.fact.collect()
    assert len(facts) == 5
    assert sum(f.date_key is None for f in facts) == 1
    assert sum(f.vessel_key is None for f in facts) == 1
    assert sum(f.terminal_key is None for f in facts) == 1
    assert sum(f.weather_key is None for f in facts) == 2


def test_counts_by_season(star):
    assert rows(A.total_events(star, START, END)) == [(4,)]
    assert rows(A.wet_season_events(star, START, END)) == [(1,)]
    assert rows(A.dry_season_events(star, START, END)) == [(3,)]


def test_daily_arrivals_departures(star):
    assert rows(A.daily_arrivals_departures(star, START, END)) == [
        (dt.date(2025, 10, 31), 1, 0), (dt.date(2025, 11, 1), 0, 1), (dt.date(2025, 11, 2), 0, 0)]


def test_cargo_by_season(star):
    assert rows(A.cargo_by_season(star, START, END)) == [("Hivernage", 100), ("Saison Seche", 900)]


def test_weather_questions(star):
    assert rows(A.delay_by_weather(star, START, END)) == [("Rain", 50.0, 1), ("Sunny", 10.0, 1)]
    assert rows(A.delay_by_temperature(star, START, END)) == [("22.75", 50.0), ("25", 10.0)]
    assert rows(A.weather_summary(star, START, END)) == [
        ("Rain", 2, 22.75, 82.0, 50.0, 500), ("Sunny", 1, 25.0, 70.0, 10.0, 100)]


OCT_31, NOV_1, NOV_2 = dt.date(2025, 10, 31), dt.date(2025, 11, 1), dt.date(2025, 11, 2)
WET, DRY = "Hivernage", "Saison Seche"


def test_traffic_and_performance_boards(star):
    assert rows(A.daily_cargo_volume(star, START, END)) == [(OCT_31, 100), (NOV_1, 500), (NOV_2, 400)]
    assert sorted(rows(A.vessel_type_distribution(star))) == [("Cargo", 2), ("Tanker", 2)]
    assert rows(A.daily_average_delay(star, START, END)) == [(OCT_31, 10.0), (NOV_1, 50.0), (NOV_2, 0.0)]
    assert rows(A.top_terminals(star, START, END)) == [
        ("T1", "Port Autonome de Dakar", 2, 300, 15.0, 30.0), ("T2", "Port Autonome de Dakar", 1, 300, 30.0, None)]
    assert rows(A.top_vessels(star, START, END)) == [("Alba", "Tanker", "SN", 2, 300), ("Bora", "Cargo", "FR", 1, 300)]
    assert rows(A.top_flags(star, START, END)) == [("SN", 2), ("FR", 1)]
    assert rows(A.duration_by_terminal(star, START, END)) == [("T2", 30.0), ("T1", 15.0)]


def test_seasonal_board(star):
    assert rows(A.daily_events_by_season(star, START, END)) == [(OCT_31, WET, 1), (NOV_1, DRY, 2), (NOV_2, DRY, 1)]
    assert rows(A.monthly_breakdown(star, START, END)) == [("October", WET, 1, 10.0, 100), ("November", DRY, 3, 25.0, 900)]
    assert rows(A.daily_delay_by_season(star, START, END)) == [(OCT_31, WET, 10.0), (NOV_1, DRY, 50.0), (NOV_2, DRY, 0.0)]


def test_panel_calculations(star):
    assert rows(A.daily_delay_summary(star, START, END)) == [(20.0, 50.0)]
    assert sorted(rows(A.daily_events_summary(star, START, END))) == [(WET, 1.0, 1, 1), (DRY, 1.5, 2, 1)]
    assert sorted(rows(A.daily_delay_season_summary(star, START, END))) == [(WET, 10.0, 10.0, 10.0), (DRY, 25.0, 50.0, 0.0)]
    assert rows(A.latest_daily_events(star, START, END)) == [(NOV_2, 1)]
    assert rows(A.season_pivot_events(star, START, END)) == [(OCT_31, 1, None), (NOV_1, None, 2), (NOV_2, None, 1)]
    assert rows(A.season_pivot_delay(star, START, END)) == [(OCT_31, 10.0, None), (NOV_1, None, 50.0), (NOV_2, None, 0.0)]
    assert sorted(rows(A.season_share(star, START, END))) == [(WET, 1, 25.0), (DRY, 3, 75.0)]
    assert sorted(rows(A.vessel_type_share(star))) == [("Cargo", 2, 50.0), ("Tanker", 2, 50.0)]
    assert [r.band for r in A.delay_bands_daily(star, START, END).collect()] == ["green", "yellow", "green"]
    assert rows(A.weather_delay_bands(star, START, END)) == [("Rain", 50.0, 1, "yellow"), ("Sunny", 10.0, 1, "green")]


def test_bands_start_at_their_limits(spark):
    values = spark.createDataFrame([(29.9,), (30.0,), (59.9,), (60.0,), (None,)], "v double")
    assert [r[0] for r in values.select(A.band("v", 30, 60)).collect()] == ["green", "yellow", "yellow", "red", None]


def test_profile_of_the_clean_zone(spark, lake):
    found = P.profile(R.read_clean_port(spark, lake), 2)
    assert {r.traffic_type for r in found.traffic_types.collect()} == {"Arrival", "DEPARTURE", "real_time_position", None}
    assert [(r.vessel_id, r.status) for r in found.first_rows.collect()] == [("a", "Scheduled Arrival"), ("a", "Scheduled Departure")]
    assert ("cargo_volume", "bigint") in found.schema


def test_exports_and_published_messages_read_back(spark, lake, scratch):
    calls = R.read_clean_port(spark, lake)
    assert sinks.export_csv_jsonl(calls, f"{scratch}/csv", f"{scratch}/jsonl")
    expected = {(r.vessel_id, r.cargo_volume, r.arrival_time) for r in calls.collect()}
    for found in (spark.read.option("header", True).schema(calls.schema).csv(f"{scratch}/csv"), spark.read.schema(calls.schema).json(f"{scratch}/jsonl")):
        assert {(r.vessel_id, r.cargo_volume, r.arrival_time) for r in found.collect()} == expected
    assert not sinks.export_csv_jsonl(calls.limit(0), f"{scratch}/none", f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")

    feeds.publish(calls.select("vessel_id", "cargo_volume"), "port_traffic", f"{scratch}/topic", key="vessel_id")
    sent = {(r.topic, r.key, json.loads(r.value)["cargo_volume"]) for r in spark.read.parquet(f"{scratch}/topic").collect()}
    assert sent == {("port_traffic", i, cargo) for i, cargo, _ in expected}


def test_a_refresh_reads_each_source_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    port = spark.createDataFrame([(str(i), f"2025-01-{i + 1:02}") for i in range(20)], "vessel_id string, arrival_time string")
    R.refresh_warehouse(spark, port.withColumn("vessel_id", counted("vessel_id")), None, R.Lake(f"{scratch}/lake"), "2026-03-01")
    assert reads.value == 20
