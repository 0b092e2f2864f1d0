"""Daily figures kept beside the facts answer dashboards as the facts themselves do."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from quayside.operators import analytics as A
from quayside.operators import summaries
from quayside.operators.sinks import read_stored
from quayside.plans import refresh as R
from quayside.plans import runs
from quayside.sources.tables import read_table

WHOLE = ("1900-01-01", "2999-12-31")


@pytest.fixture(scope="module")
def lake(spark, tables, tmp_path_factory):
    """A lake with daily figures, refreshed twice; the second run breaks off after the facts and is repeated."""
    lake = R.Lake(str(tmp_path_factory.mktemp("lake")))
    port, weather = (read_table(spark, str(tables), name) for name in ("port_rows", "weather_rows"))
    R.refresh_new_landings(spark, port, weather, lake, "2025-10-01", "2025-10-01", daily=("daily_totals",))

    def break_off(step):
        if step == "facts":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        R.refresh_new_landings(spark, port, weather, lake, "2026-03-01", on_step=break_off)
    R.refresh_new_landings(spark, port, weather, lake, "2026-03-02", daily=("terminal_days",))
    return lake


def totals_of(spark, lake):
    return read_stored(spark, lake.table("daily_totals"), summaries.DAILY_TOTALS_SCHEMA)


def test_stored_totals_equal_those_of_all_facts(spark, lake):
    facts, totals = R.read_star(spark, lake).fact, totals_of(spark, lake)
    assert as_bag(totals.collect()) == as_bag(summaries.daily_totals(facts).select(totals.columns).collect())
    per_breakdown = {r.breakdown: r.n for r in totals.groupBy("breakdown").agg(F.sum("events").alias("n")).collect()}
    assert per_breakdown == dict.fromkeys(("terminal", "vessel", "traffic_type"), facts.count())


@pytest.mark.parametrize("span", [(A.DEFAULT_START, A.DEFAULT_END), ("2025-03-05", "2025-03-05"), WHOLE, ("1999-01-01", "1999-01-02")])
def test_answers_from_totals_equal_those_from_facts(spark, lake, span):
    star, totals = R.read_star(spark, lake), totals_of(spark, lake)
    pairs = [(summaries.total_events(totals, *span), A.total_events(star, *span)),
             (summaries.daily_average_delay(totals, *span), A.daily_average_delay(star, *span)),
             (summaries.top_terminals(totals, star.dim_terminal, *span), A.top_terminals(star, *span))]
    for got, expected in pairs:
        assert got.columns == expected.columns and [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_dashboards_answer_from_the_lake_as_it_is_now(spark, tables, tmp_path):
    lake, port = R.Lake(str(tmp_path / "lake")), read_table(spark, str(tables), "port_rows")
    for part, as_of in ((R.landing_day() < "2025-10-01", "2026-03-01"), (R.landing_day() >= "2025-10-01", "2026-03-02")):
        R.refresh_warehouse(spark, port.where(part), None, lake, as_of)
        assert runs.run_total_events(spark, lake.root).first()[0] == A.total_events(R.read_star(spark, lake)).first()[0]
    assert runs.run_total_events(spark, lake.root).first()[0] == runs.run_total_events(spark, str(tables)).first()[0]


def test_a_refresh_renews_only_the_days_it_touched(spark, lake, tables):
    files = lambda: {f for (f,) in totals_of(spark, lake).select(F.input_file_name()).distinct().collect()}
    before = files()
    day = "2025-06-02"
    call = read_table(spark, str(tables), "port_rows").limit(1).withColumns({"arrival_time": F.lit(f"{day} 07:00"), "vessel_id": F.lit("late")})
    R.refresh_warehouse(spark, call, None, lake, "2026-03-05")
    changed = files() ^ before
    assert changed and all("date_key=20250602" in f for f in changed)
    test_stored_totals_equal_those_of_all_facts(spark, lake)


def test_service_levels_lie_within_the_stated_error(spark, lake):
    star, days = R.read_star(spark, lake), read_stored(spark, lake.table("terminal_days"), summaries.TERMINAL_DAYS_SCHEMA)
    names = {r.terminal_key: r.terminal_name for r in star.dim_terminal.collect()}
    for span in [WHOLE, (A.DEFAULT_START, A.DEFAULT_END), ("2025-03-05", "2025-03-05")]:
        facts = [f for f in A.in_range(star.fact, *span).collect() if f.terminal_key in names]
        made = {r.terminal: r for r in summaries.service_levels(days, star.dim_terminal, *span).collect()}
        assert set(made) == {names[f.terminal_key] for f in facts}
        for name, r in made.items():
            own = [f for f in facts if names[f.terminal_key] == name]
            vessels = len({f.vessel_key for f in own} - {None})
            assert r.events == len(own) and abs(r.vessels - vessels) <= max(1, vessels / 20)
            for measure, low, high in (("delay_minutes", r.delay_p50, r.delay_p90), ("operation_duration_hours", r.duration_p50, r.duration_p90)):
                values = [v for f in own if (v := f[measure]) is not None]
                for rank, got in ((50, low), (90, high)):
                    if not values:
                        assert got is None
                        continue
                    below, at = sum(v < got for v in values), sum(v <= got for v in values)
                    assert 100 * below <= (rank + 1) * len(values) and 100 * at >= (rank - 1) * len(values)


def test_a_choice_of_days_becomes_few_spans(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(3 * i + i * i // 40) for i in range(200)]
    table = spark.createDataFrame([(d,) for d in [*days, days[0] - dt.timedelta(1), days[-1] + dt.timedelta(1), None]], "date date")
    assert {r.date for r in table.where(R.on_days(days)).collect()} == set(days)
    assert {r.date for r in table.where(R.on_days([days[3], None])).collect()} == {days[3], None}
    assert table.where(R.on_days([])).count() == 0
