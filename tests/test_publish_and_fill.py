"""Sighting messages, fallback readings, terminal filling and imputation on rows built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quayside.operators import impute
from quayside.plans.feeds import sighting_messages
from quayside.sources import feeds


def test_sighting_messages_follow_the_field_rules(spark):
    # Sightings made up for the test: a 7-digit link, a 9-digit MMSI, and a link with neither.
    rows = [("SEA STAR\nContainer Ship", None, "X\nContainer Ship", "", "https://s/fr/vessels/details/3000051",
             "2025-07-07T00:22:05.000000Z"),
            ("BULKY\nBulk Carrier", 248010067, "Bulk Carrier", "2015", "https://s/fr/vessels/details/248010067",
             "2025-07-07T00:22:05.000000Z"),
            ("ODD", None, "Tug", "SN", "https://s/fr/vessels/details/0248010035", "2025-07-07T00:22:05.000000Z")]
    df = spark.createDataFrame(rows, "vessel_name string, vessel_mmsi bigint, vessel_type string, flag string, "
                                     "source_url string, detected_at string")
    got = {r.vessel_name: r for r in sighting_messages(df, "Main Harbour").collect()}
    star = got["SEA STAR"]
    assert (star.msg_key, star.imo_number, star.vessel_id, star.flag, star.vessel_type, star.cargo_type) == \
        ("3000051", 3000051, "3000051", "UNK", "Container Ship", "Container")
    bulky = got["BULKY"]
    assert (bulky.imo_number, bulky.flag, bulky.cargo_type, bulky.delay_minutes) == (248010067, "UNK", "Bulk", 0)
    odd = got["ODD"]
    assert odd.msg_key is None and odd.imo_number is None and odd.vessel_id.endswith("/0248010035")
    assert odd.cargo_volume is None and odd.draft_depth is None and odd.status == "At Port"


def test_city_fallback_fills_failed_calls_only_when_asked(spark):
    # Replies made up for the test: one good, one failed, one with an empty weather list.
    payloads = spark.createDataFrame(
        [(1, "weather_city", 200, '{"main": {"temp": 21.5, "humidity": 63}, "weather": [{"description": "mist"}]}'),
         (2, "weather_city", 503, ""),
         (3, "weather_city", 200, '{"main": {"temp": 20.0, "humidity": 60}, "weather": []}')],
        "payload_id bigint, feed string, http_status int, body string").withColumn(
        "fetched_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))
    off = {r.payload_id: r for r in feeds.city_readings(payloads).collect()}
    assert set(off) == {1, 3} and off[1].condition == "mist" and off[3].condition is None
    on = {r.payload_id: r for r in feeds.city_readings(payloads, fallback=True).collect()}
    assert (on[2].temperature, on[2].humidity, on[2].condition) == (30.0, 70, "Sunny")
    assert on[2].imputed_fields == ["temperature", "humidity", "condition"] and on[1].imputed_fields == []


def test_imputation_fills_only_nulls_within_ranges(spark):
    rows = [("a", None, None, "Rain"), ("b", 5, 3.0, None)]
    df = spark.createDataFrame(rows, "vessel_id string, quay_number bigint, draft_depth double, "
                                     "weather_condition string")
    rules = [r for r in impute.PORT_CALL_RULES if r.column in df.columns]
    got = {r.vessel_id: r for r in impute.impute_fields(df, rules, ["vessel_id"]).collect()}
    assert 1 <= got["a"].quay_number <= 15 and 8.0 <= got["a"].draft_depth <= 14.0
    assert got["a"].weather_condition == "Rain" and got["a"].imputed_fields == ["draft_depth", "quay_number"]
    assert got["b"].quay_number == 5 and got["b"].weather_condition in ("Sunny", "Cloudy", "Partly Cloudy")
    assert got["b"].imputed_fields == ["weather_condition"]
    again = {r.vessel_id: r for r in impute.impute_fields(df, rules, ["vessel_id"]).collect()}
    assert again == got


def test_missing_ids_get_numbers_in_range(spark):
    df = spark.createDataFrame([(None, None, "2025-01-01")], "vessel_id string, imo_number bigint, arrival string")
    got = impute.impute_fields(df, impute.PORT_CALL_RULES, ["arrival"]).first()
    assert 100000 <= int(got.vessel_id) <= 999999 and 9000000 <= got.imo_number <= 9999999
    assert got.imputed_fields == ["imo_number", "vessel_id"]


def test_feed_defaults_on_made_up_payloads(spark):
    # Payloads made up for the test.
    bodies = [
        (1, "weather_current", 200, '{"current": {"temperature_2m": 24.6, "relative_humidity_2m": 78.9}}'),
        (2, "weather_current", 200, '{"current": {"temperature_2m": 20.0, "relative_humidity_2m": 60, '
                                    '"weather_code": null}}'),
        (3, "weather_current", 200, '{"current": {"temperature_2m": 20.0, "weather_code": 61}}'),
        (4, "weather_current", 500, ""),
        (5, "schedule", 200, '{"data": {"arrivals": [{"vesselImo": 0, "vesselName": "NONAME"}, 7, '
                             '{"vesselImo": 9123456, "date": "2025-11-01T05:00:00Z"}, null]}}'),
    ]
    payloads = spark.createDataFrame(bodies, "payload_id bigint, feed string, http_status int, body string") \
        .withColumn("fetched_at", F.to_timestamp(F.lit("2025-11-02 10:00:00")))
    current = {r.payload_id: r for r in feeds.current_readings(payloads).collect()}
    assert set(current) == {1, 2, 3}
    assert (current[1].condition, current[1].humidity) == ("Sunny", 78)
    assert current[2].condition == "Sunny" and current[3].condition == "Rain"
    assert current[1].timestamp == "2025-11-02T10:00:00.000000Z" and current[1].source == "open-meteo-realtime"
    calls = sorted(feeds.schedule_calls(payloads).collect(), key=lambda r: r.vessel_id)
    assert [(r.vessel_id, r.imo_number, r.vessel_name) for r in calls] == [
        ("9123456", 9123456, "Unknown"), ("NONAME", None, "NONAME")]
    assert calls[1].arrival_time == "2025-11-02T10:00:00.000000Z" and calls[0].arrival_time == "2025-11-01T05:00:00Z"
    assert all(r.status == "Scheduled Arrival" and r.departure_time is None for r in calls)
