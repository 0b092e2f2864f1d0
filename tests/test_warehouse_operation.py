"""The port-row gate, the live board, refreshes by landing period, refreshes of every feed, and resets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from quayside import schemas as S
from quayside.operators import validation
from quayside.plans import feeds, harbour, runs
from quayside.plans import refresh as R
from quayside.sources.tables import read_table
from quayside.streaming import board


def test_port_gate(spark, scratch):
    sound = {"src_file": "a", "vessel_id": "7", "arrival_time": "2025-01-02T03:04Z", "pilot_required": "yes", "draft_depth": " 1.5e0 "}
    # Made-up faults, each with the rules it breaks.
    faults = [
        ({}, []),
        ({"vessel_id": " nan "}, ["missing_id"]),
        ({"arrival_time": "NaT"}, ["missing_time"]),
        ({"departure_time": "junk"}, ["bad_time"]),
        ({"imo_number": "12d", "pilot_required": "x"}, ["bad_number", "bad_boolean"]),
        ({"cargo_volume": "-3"}, ["negative_value"]),
        ({"departure_time": "2025-01-01"}, ["time_order"]),
        ({"delay_minutes": "-3", "quay_number": "NaN"}, []),
    ]
    rows = [tuple({**sound, **change}.get(f) for f in S.RAW_PORT_SCHEMA.fieldNames()) for change, _ in faults]
    landed = spark.createDataFrame(rows + rows[1:2], S.RAW_PORT_SCHEMA)
    checked = validation.with_broken_rules(landed).collect()
    assert [r.broken_rules for r in checked] == [rules for _, rules in faults] + [["missing_id"]]
    report = {r.rule: (r.src_file, r.failing_rows, r.total_rows) for r in validation.failures_per_file(validation.with_broken_rules(landed)).collect()}
    assert report == {rule: ("a", 2 if rule == "missing_id" else 1, 9) for rule in validation.port_row_rules()}
    validation.split_port_rows(landed, f"{scratch}/accepted", f"{scratch}/quarantine")
    parts = [spark.read.parquet(f"{scratch}/{part}").select(landed.columns) for part in ("accepted", "quarantine")]
    assert [p.count() for p in parts] == [2, 7]
    assert as_bag(parts[0].unionByName(parts[1]).collect()) == as_bag(landed.collect())


@pytest.mark.parametrize("stop", [(0, "dimensions"), (1, "cleaned")])
def test_landing_periods_end_in_a_complete_star(spark, tables, stop):
    facts = harbour.run_refresh_new_landings(spark, str(tables), cuts=("2025-09-01",), stop=stop)
    whole = runs.star(spark, str(tables)).fact
    ids = ["event_id", "date_key", "weather_key", "status"]
    assert as_bag(facts.select(ids).collect()) == as_bag(whole.select(ids).collect())


def test_a_refresh_reads_only_new_landings(spark, tables, scratch):
    port, weather = (read_table(spark, str(tables), name) for name in ("port_rows", "weather_rows"))
    lake, day = R.Lake(f"{scratch}/lake"), R.landing_day()
    early = R.refresh_new_landings(spark, port, weather, lake, "2025-07-01", "2025-07-01")["port"].counts
    assert early["union"] == port.where(day < "2025-07-01").count() > 0
    late = R.refresh_new_landings(spark, port, weather, lake, "2026-03-01")["port"].counts
    assert late["union"] == port.where(day >= "2025-07-01").count() > 0
    last = port.agg(F.max(day)).first()[0]
    again = R.refresh_new_landings(spark, port, weather, lake, "2026-03-02")["port"].counts
    assert again["inserted"] == 0 and again["union"] <= port.where(day >= last).count()


def test_every_feed_reaches_the_warehouse(spark, tables, scratch):
    lake = R.Lake(f"{scratch}/lake")
    feeds.refresh_from(spark, lake, f"{scratch}/nothing")
    assert not os.path.exists(lake.root)
    feeds.refresh_from(spark, lake, str(tables), as_of="2026-03-01")
    calls, facts = R.read_clean_port(spark, lake), R.read_star(spark, lake).fact
    assert facts.count() == calls.count() > feeds.run_clean_all_port_feeds(spark, str(tables)).count()
    before = as_bag(facts.collect())
    again = feeds.refresh_from(spark, lake, str(tables), as_of="2026-03-05")
    assert again["port"].counts["inserted"] == 0 and as_bag(R.read_star(spark, lake).fact.collect()) == before


@pytest.mark.parametrize("names", [None, ["dim_weather"]])
def test_a_reset_star_is_filled_again(spark, tables, scratch, names):
    lake = R.Lake(f"{scratch}/lake")
    port, weather = (read_table(spark, str(tables), name) for name in ("port_rows", "weather_rows"))

    def stored():
        star = R.read_star(spark, lake)
        return [as_bag(t.collect()) for t in (star.dim_date, star.dim_vessel, star.dim_terminal, star.dim_weather, star.fact)]

    assert {r.rows_before for r in R.reset_warehouse(spark, lake).collect()} == {0}
    R.refresh_warehouse(spark, port, weather, lake, "2026-03-01")
    before = stored()
    with pytest.raises(ValueError):
        R.reset_warehouse(spark, lake, ["dim_date", "dim_tide"])
    assert stored() == before
    report = {r.table_name: r for r in R.reset_warehouse(spark, lake, names).collect()}
    emptied = set(S.STAR_SCHEMAS) if names is None else {*names, "fact_port_events"}
    for name, row in report.items():
        assert row.rows_before > 0 and row.rows_after == (0 if name in emptied else row.rows_before)
        assert row.column_names == sorted(S.STAR_SCHEMAS[name].fieldNames())
    R.refresh_warehouse(spark, port, weather, lake, "2026-03-01")
    assert stored() == before
