"""Visits, arrival delays, occupancy and ships against plain-Python versions, on made-up calls."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import as_bag
from quayside.operators import forecast, visits

SCHEMA = "imo_number bigint, vessel_id string, arrival_time timestamp, departure_time timestamp, terminal string, status string"
START = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)


def made_up_calls(seed: int, rows: int = 300) -> list[tuple]:
    rng = random.Random(seed)

    def moment():
        return None if rng.random() < 0.15 else START + rng.randrange(24 * 40) * HOUR

    found = []
    for _ in range(rows):
        arrival = moment()
        departure = moment() if arrival is None or rng.random() < 0.3 else arrival + rng.randrange(60) * HOUR
        # One busy vessel holds half of the calls.
        imo = 1 if rng.random() < 0.5 else rng.choice([None, 0, 2, 3, 4])
        found.append((imo, rng.choice([None, "x", "y"]), arrival, departure, rng.choice([None, "Nord", "Sud", "É"]),
                      rng.choice(["Scheduled Arrival", "Expected", "Arrived", "Berthed", "At Port", None])))
    return list(dict.fromkeys(found))


def chained(spans: list[tuple], gap: dt.timedelta) -> list[list[tuple]]:
    groups: list[list[tuple]] = []
    for span in sorted(spans, key=lambda s: s[:2]):
        if groups and span[0] <= max(s[1] for s in groups[-1]) + gap:
            groups[-1].append(span)
        else:
            groups.append([span])
    return groups


@pytest.mark.parametrize("gap", [0, 5, 24])
def test_visits(spark, gap):
    calls = made_up_calls(gap) + [(9, None, START, START - 50 * HOUR, None, None)]
    expected = []
    for imo in {c[0] for c in calls} - {None, 0}:
        spans = []
        for _, _, arrival, departure, terminal, _ in (c for c in calls if c[0] == imo and (c[2] or c[3])):
            start = arrival or departure
            spans.append((start, max(start, departure or start), terminal))
        for group in chained(spans, gap * HOUR):
            expected.append((imo, group[0][0], max(s[1] for s in group), len(group), sorted({s[2] for s in group} - {None})))
    got = visits.port_visits(spark.createDataFrame(calls, SCHEMA), gap)
    assert got.columns == ["imo_number", "visit_start", "visit_end", "calls", "terminals"]
    assert as_bag(got.collect()) == as_bag(expected)


@pytest.mark.parametrize("window", [0, 7, 72])
def test_arrival_delays(spark, window):
    calls = made_up_calls(window + 1)
    expected = set()
    for imo, _, time, _, _, status in calls:
        if imo and time and status in ("Scheduled Arrival", "Expected"):
            near = [c[2] for c in calls if c[0] == imo and c[2] and c[5] in ("Arrived", "Berthed") and abs(c[2] - time) <= window * HOUR]
            best = min(near, key=lambda t: (abs(t - time), t), default=None)
            expected.add((imo, time, best, (best - time).total_seconds() / 60 if best else None))
    rows = spark.createDataFrame(calls + calls, SCHEMA)
    assert as_bag(visits.arrival_delays(rows, window).collect()) == as_bag(expected)


def test_terminal_occupancy(spark):
    calls = made_up_calls(5)
    spans: dict = {}
    for number, (imo, vessel, arrival, departure, terminal, _) in enumerate(calls):
        if terminal and arrival and departure and departure > arrival:
            spans.setdefault((terminal, imo or vessel or number), []).append((arrival, departure))
    present: dict = {}
    for (terminal, _), stays in spans.items():
        for hour in {a + n * HOUR for a, d in stays for n in range((d - a) // HOUR)}:
            present[terminal, hour] = present.get((terminal, hour), 0) + 1
    expected = {}
    for (terminal, hour), vessels in present.items():
        peak, hours = expected.get((terminal, hour.date()), (0, 0))
        expected[terminal, hour.date()] = max(peak, vessels), hours + vessels
    got = visits.terminal_occupancy(spark.createDataFrame(calls, SCHEMA)).collect()
    assert as_bag(got) == as_bag((*k, peak, float(hours)) for k, (peak, hours) in expected.items())


def test_forecast_learns_weekdays_and_ignores_the_future(spark):
    cutoff = dt.datetime(2026, 2, 1)
    # Made-up harbour: four arrivals every Monday, none on other days; another terminal opens later.
    days = [cutoff - dt.timedelta(days=n) for n in range(-40, 400)]
    rows = [(1, str(n), day, None, "Nord", None) for day in days if day.weekday() == 0 for n in range(4)]
    calls = spark.createDataFrame(rows + [(1, "z", cutoff, None, "Sud", None)], SCHEMA)
    got = forecast.terminal_arrivals(calls, "2026-02-01", 28).collect()
    assert len(got) == 28 and {r.terminal for r in got} == {"Nord"}
    assert {(r.day.weekday() == 0, r.actual) for r in got} == {(True, 4), (False, 0)}
    assert min(r.predicted for r in got if r.day.weekday() == 0) > 4 * max(r.predicted for r in got if r.day.weekday() != 0) >= 0
    past = forecast.terminal_arrivals(calls.where("arrival_time < '2026-02-01'"), "2026-02-01", 28).collect()
    assert as_bag(r[:3] for r in past) == as_bag(r[:3] for r in got)


def test_equal_spans_at_two_terminals_stay_in_one_visit(spark):
    """Many calls with the same times, in any order, after an earlier visit of the same day."""
    at = lambda hour: dt.datetime(2025, 3, 1, hour)
    rows = [(1, at(1), at(1), "A")] + [(1, at(20), at(20), f"T{i}") for i in range(12)]
    for parts in range(1, 6):
        calls = spark.createDataFrame(rows, "imo_number bigint, arrival_time timestamp, departure_time timestamp, terminal string").repartition(parts)
        assert sorted((r.calls, len(r.terminals)) for r in visits.port_visits(calls, 3).collect()) == [(1, 1), (12, 12)]
