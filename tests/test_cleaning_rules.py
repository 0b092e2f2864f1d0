"""Typing, parsing and classification rules on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.cleaning import clean_port_calls, clean_weather
from quayside.operators.dedup import keep_smallest


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_boolean_spellings(spark):
    df = one_column(spark, ["true", "True", "1", "0", "yes", "1.0", "x", " FALSE ", None])
    got = [r[0] for r in df.select(C.to_boolean("v")).collect()]
    assert got == [True, True, True, False, True, None, None, False, None]


def test_numbers_truncate_and_nan_is_null(spark):
    df = one_column(spark, ["70.9", "NaN", "12.5", "3000477.0", "-12.7", "x", None, "0"])
    got = [tuple(r) for r in df.select(C.to_int("v"), C.to_long("v"), C.to_double("v")).collect()]
    assert got == [(70, 70, 70.9), (None, None, None), (12, 12, 12.5), (3000477, 3000477, 3000477.0),
                   (-12, -12, -12.7), (None, None, None), (None, None, None), (0, 0, 0.0)]


def test_instants_in_mixed_layouts(spark):
    df = one_column(spark, ["2025-11-01T05:00", "2025-11-01 05:00:00", "2025-11-01T00:30:00+01:00",
                            "2025-11-01T05:00:00Z", "NaT", "junk", "", None])
    got = [r[0] for r in df.select(C.parse_instant("v")).collect()]
    five = dt.datetime(2025, 11, 1, 5, 0)
    assert got == [five, five, dt.datetime(2025, 10, 31, 23, 30), five, None, None, None, None]


def test_offset_instant_falls_in_wet_season(spark):
    df = one_column(spark, ["2025-11-01T00:30:00+01:00"])
    assert df.select(C.season(F.to_date(C.parse_instant("v")))).first()[0] == "Hivernage"


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2025, 11, 2),)], "d date")
    row = df.select(F.dayofweek("d"), F.date_format("d", "EEEE"), F.dayofweek("d").isin(1, 7)).first()
    assert tuple(row) == (1, "Sunday", True)


def test_season_boundaries(spark):
    days = [dt.date(2025, 5, 31), dt.date(2025, 6, 1), dt.date(2025, 10, 31), dt.date(2025, 11, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(C.season("d")).collect()]
    assert got == ["Saison Seche", "Hivernage", "Hivernage", "Saison Seche"]


def test_weather_codes(spark):
    df = one_column(spark, [0, 1, 3, 4, 61, None], "int")
    got = [r[0] for r in df.select(C.weather_code_condition("v")).collect()]
    assert got == ["Sunny", "Cloudy", "Cloudy", "Rain", "Rain", None]


def test_cargo_class_is_case_sensitive(spark):
    df = one_column(spark, ["Bulk Carrier", "container ship", "Container Ship", None])
    got = [r[0] for r in df.select(C.cargo_class("v")).collect()]
    assert got == ["Bulk", "General", "Container", "General"]


def test_number_label(spark):
    df = one_column(spark, [25.0, 22.75, 9.5, None], "double")
    assert [r[0] for r in df.select(C.number_label("v")).collect()] == ["25", "22.75", "9.5", None]


def test_hash_key_is_stable_and_positive(spark):
    df = one_column(spark, ["3000879"])
    assert df.select(C.hash_key("v")).first()[0] == 844974405099922178


def test_keep_smallest_nulls_last_and_null_keys_group(spark):
    rows = [("a", None, 2), ("a", "x", 5), ("a", "x", 1), (None, "z", 1), (None, "y", 9)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = sorted(keep_smallest(df, ["k"], ["s", "n"]).collect(), key=lambda r: str(r.k))
    assert [tuple(r) for r in got] == [(None, "y", 9), ("a", "x", 1)]


def test_same_instant_in_two_layouts_is_one_reading(spark):
    # Readings made up for the test; the two layouts name the same instant.
    rows = [("h", "2025-11-01T05:00", "24.0", "70", "Rain", None),
            ("h", "2025-11-01 05:00:00", "23.0", "70.9", "Sunny", None),
            ("h", None, "1.0", "NaN", None, None),
            ("h", "junk", "2.0", "5", None, None)]
    df = spark.createDataFrame(rows, "src_file string, timestamp string, temperature string, humidity string, "
                                     "condition string, source string")
    got = clean_weather(df, "2026-03-01").orderBy(F.asc_nulls_last("timestamp")).collect()
    assert len(got) == 2
    assert (got[0].temperature, got[0].humidity, got[0].condition) == (23.0, 70, "Sunny")
    assert got[1].timestamp is None and got[1].temperature == 1.0 and got[1].date is None


def test_call_without_times_is_filed_under_load_day(spark):
    rows = [("x", "v1", None, None, "Arrived"), ("x", "v1", "", "NaT", "Arrived")]
    df = spark.createDataFrame(rows, "src_file string, vessel_id string, arrival_time string, "
                                     "departure_time string, status string")
    got = clean_port_calls(df, "2026-03-01 10:00:00").collect()
    assert len(got) == 1 and got[0].date == dt.date(2026, 3, 1)


def test_lookback_includes_both_ends_and_drops_untimed_calls(spark):
    from quayside.operators.profiling import recent_calls

    as_of = dt.datetime(2026, 3, 1)
    times = [as_of, as_of - dt.timedelta(days=30), as_of - dt.timedelta(days=30, seconds=1),
             as_of + dt.timedelta(seconds=1), None]
    rows = [(f"v{i}", t, None, t.date() if t else dt.date(2026, 3, 1)) for i, t in enumerate(times)]
    calls = spark.createDataFrame(rows, "vessel_id string, arrival_time timestamp, departure_time timestamp, "
                                        "date date")
    got = sorted(r.vessel_id for r in recent_calls(calls, "2026-03-01 00:00:00", "30 days").collect())
    assert got == ["v0", "v1"]


def test_shifted_bounds_equal_old_bounds_moved(spark):
    from quayside.operators.profiling import shift_times

    rows = [("a", "Arrived", dt.datetime(2025, 3, 10, 7, 30), None),
            ("b", "Departed", None, dt.datetime(2025, 4, 1, 23, 59)),
            ("c", "Anchored", dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 2, 12, 0))]
    calls = spark.createDataFrame(rows, "vessel_id string, status string, arrival_time timestamp, "
                                        "departure_time timestamp")
    result = shift_times(calls, -40)
    before, after = result.bounds_before.first(), result.bounds_after.first()
    delta = dt.timedelta(days=40)
    assert all(after[i] == before[i] - delta for i in range(4))
    shifted = {r.vessel_id: r for r in result.rows.collect()}
    assert shifted["b"].arrival_time is None and shifted["a"].arrival_time.time() == dt.time(7, 30)
