"""Laws of the warehouse refresh: reruns, counts, partitioning and day replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import as_bag
from quayside.operators import analytics as A
from quayside.operators import warehouse as W
from quayside.operators.sinks import read_stored, replace_partitions
from quayside.plans import refresh as R
from quayside.schemas import FACT_SCHEMA, STAR_SCHEMAS
from quayside.sources.tables import read_table


def snapshot(spark, lake):
    out = {"clean_port": as_bag(R.read_clean_port(spark, lake).collect()),
           "clean_weather": as_bag(R.read_clean_weather(spark, lake).collect())}
    for name, schema in STAR_SCHEMAS.items():
        out[name] = as_bag(read_stored(spark, lake.table(name), schema).collect())
    return out


def test_rerun_changes_nothing_and_facts_match_calls(spark, tables, scratch):
    port = read_table(spark, str(tables), "port_rows")
    weather = read_table(spark, str(tables), "weather_rows")
    lake = R.Lake(scratch)
    R.refresh_warehouse(spark, port, weather, lake, "2026-03-01 00:00:00")
    first = snapshot(spark, lake)
    counts = R.refresh_warehouse(spark, port, weather, lake, "2026-03-02 00:00:00")
    assert counts["port"].counts["inserted"] == 0
    assert counts["weather"].counts["inserted"] == 0
    assert snapshot(spark, lake) == first
    assert len(first["fact_port_events"]) == len(first["clean_port"])


def test_results_do_not_depend_on_partitioning(spark, tables):
    port = read_table(spark, str(tables), "port_rows")
    weather = read_table(spark, str(tables), "weather_rows")
    one = A.delay_by_weather(R.lazy_star(port.coalesce(1), weather.coalesce(1), "2026-03-01"))
    many = A.delay_by_weather(R.lazy_star(port.repartition(7), weather.repartition(5), "2026-03-01"))
    assert as_bag(one.collect()) == as_bag(many.collect())


def test_seasons_add_up_to_total(spark, tables):
    star = R.lazy_star(read_table(spark, str(tables), "port_rows"),
                       read_table(spark, str(tables), "weather_rows"), "2026-03-01")
    total = A.total_events(star, "2025-01-01", "2026-12-31").first()[0]
    wet = A.wet_season_events(star, "2025-01-01", "2026-12-31").first()[0]
    dry = A.dry_season_events(star, "2025-01-01", "2026-12-31").first()[0]
    assert wet + dry == total


def test_replace_days_keeps_other_days(spark, scratch):
    path = f"{scratch}/fact"
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    stored = [("e1", 20251101, t1), ("e2", 20251102, t1), ("e3", None, t1)]
    batch = [("e2b", 20251102, t2), ("e4", None, t2)]

    def frame(rows):
        df = spark.createDataFrame(rows, "event_id string, date_key int, created_at timestamp")
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                           for c, t in ((f.name, f.dataType) for f in FACT_SCHEMA.fields)])

    replace_partitions(frame(stored), path, "date_key")
    replace_partitions(frame(batch), path, "date_key")
    got = sorted((r.event_id, r.date_key) for r in read_stored(spark, path, FACT_SCHEMA).collect())
    assert got == [("e1", 20251101), ("e2b", 20251102), ("e4", None)]


def test_vessel_under_two_names_keeps_earliest(spark):
    calls = spark.createDataFrame(
        [(9000001, "LATER", dt.datetime(2025, 2, 1), None), (9000001, "EARLY", None, dt.datetime(2025, 1, 1)),
         (9000001, "NONE", None, None)],
        "imo_number bigint, vessel_name string, arrival_time timestamp, departure_time timestamp")
    calls = calls.select("*", *[F.lit(None).cast("string").alias(c) for c in ("vessel_type", "flag")],
                         *[F.lit(None).cast("double").alias(c) for c in ("length", "width")])
    got = W.dim_vessel(calls).collect()
    assert [(r.imo_number, r.vessel_name) for r in got] == [(9000001, "EARLY")]


def test_top_ten_breaks_ties_by_group(spark):
    facts = spark.createDataFrame([(f"F{i:02d}",) for i in range(11)], "flag string")
    got = [r.flag for r in A.top_groups(facts.groupBy("flag").count(), "count", ["flag"]).collect()]
    assert got == [f"F{i:02d}" for i in range(10)]


def test_two_batches_give_the_facts_of_one_load(spark, tables, scratch):
    port = read_table(spark, str(tables), "port_rows")
    weather = read_table(spark, str(tables), "weather_rows")
    early_port = port.where(F.col("src_file") < "raw/historical/port_sql/2025-07")
    early_weather = weather.where(F.col("timestamp") < "2025-07")
    split = R.Lake(f"{scratch}/split")
    R.refresh_warehouse(spark, early_port, early_weather, split, "2026-03-01 00:00:00")
    R.refresh_warehouse(spark, port, weather, split, "2026-03-02 00:00:00")
    whole = R.Lake(f"{scratch}/whole")
    R.refresh_warehouse(spark, port, weather, whole, "2026-03-02 00:00:00")
    cols = ["event_id", "date_key", "vessel_key", "terminal_key", "weather_key"]
    got = R.read_star(spark, split).fact.select(*cols)
    expected = R.read_star(spark, whole).fact.select(*cols)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_seeded_violations_are_counted(spark):
    from quayside.operators.analytics import Star
    from quayside.operators.quality import check_constraints
    from quayside.schemas import DIM_DATE_SCHEMA, DIM_TERMINAL_SCHEMA, DIM_VESSEL_SCHEMA, DIM_WEATHER_SCHEMA

    # Star rows made up for the test, each violation planted on purpose.
    dates = spark.createDataFrame([(20250101, None, 2025, 1, 1, 4, "Wednesday", "January", False, "Saison Seche"),
                                   (20250101, dt.date(2025, 1, 1), 2025, 1, 1, 4, "W" * 21, "January", False,
                                    "Saison Seche")], DIM_DATE_SCHEMA)
    vessels = spark.createDataFrame([(1, 9000001, "A", "T", "F", None, None, None),
                                     (None, 9000001, "B", "T", "F", None, None, None)], DIM_VESSEL_SCHEMA)
    terminals = spark.createDataFrame([(7, "T1", "Nord", "Op")], DIM_TERMINAL_SCHEMA)
    weather = spark.createDataFrame([(5, dt.date(2025, 1, 1), 20.0, "Sunny", 70, None)], DIM_WEATHER_SCHEMA)
    fact = spark.createDataFrame(
        [("e1", 20250101, 1, 7, 5, 1, 1, 1.0, "arrival", "Arrived", dt.datetime(2026, 1, 1)),
         ("e2", 20250102, 2, 8, None, 1, 1, 1.0, "x" * 51, "Arrived", dt.datetime(2026, 1, 1))], FACT_SCHEMA)
    got = {(r.table_name, r.rule, r.column_name): r.violations
           for r in check_constraints(Star(dates, vessels, terminals, weather, fact)).collect()}
    assert len(got) == 24
    assert got[("dim_date", "primary_key", "date_key")] == 2
    assert got[("dim_vessel", "primary_key", "vessel_key")] == 1
    assert got[("dim_vessel", "unique", "imo_number")] == 2
    assert got[("dim_date", "not_null", "full_date")] == 1
    assert got[("dim_date", "max_length", "day_name")] == 1
    assert got[("fact_port_events", "foreign_key", "date_key")] == 1
    assert got[("fact_port_events", "foreign_key", "vessel_key")] == 1
    assert got[("fact_port_events", "foreign_key", "terminal_key")] == 1
    assert got[("fact_port_events", "foreign_key", "weather_key")] == 0
    assert got[("fact_port_events", "max_length", "traffic_type")] == 1
    assert sum(got.values()) == 11


def test_insert_only_runs_equal_one_ordered_insert(spark, scratch):
    from quayside.operators.sinks import insert_ignore
    from quayside.schemas import ddl

    # Staged rows made up for the test: vessel v1 appears on three run days, v2 on two, one null id.
    rows = [("2025-01-01", "v1", "late"), ("2025-01-01", "v1", "early"), ("2025-01-02", "v1", "a"),
            ("2025-01-02", "v2", "z"), ("2025-01-03", "v2", "b"), ("2025-01-03", None, "n"),
            ("2025-01-03", "v3", "c")]
    df = spark.createDataFrame(rows, "run_day string, vessel_id string, status string")
    schema = ddl("vessel_id STRING, run_day STRING, status STRING")
    stepwise = f"{scratch}/stepwise"
    for day in ("2025-01-01", "2025-01-02", "2025-01-03"):
        insert_ignore(spark, df.where(F.col("run_day") == day), stepwise, "vessel_id", schema, ["run_day", "status"])
    once = f"{scratch}/once"
    insert_ignore(spark, df, once, "vessel_id", schema, ["run_day", "status"])
    def read(path):
        return as_bag(spark.read.schema(schema).parquet(path).collect())

    assert read(stepwise) == read(once) == as_bag([("v1", "2025-01-01", "early"), ("v2", "2025-01-02", "z"),
                                                   ("v3", "2025-01-03", "c")])
