"""Routes, unusual days, estimates and store differences against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import median

import pytest

from helpers import as_bag, norm
from quayside import schemas as S
from quayside.operators import quality, routes
from quayside.operators.cleaning import clean_port_calls
from quayside.sources.tables import read_table

START = dt.datetime(2025, 1, 1)


def calls_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple({**dict.fromkeys(S.CLEAN_PORT_COLUMNS), **r}.values()) for r in rows], S.CLEAN_PORT_SCHEMA)


@pytest.fixture(scope="module")
def clean(spark, tables):
    return clean_port_calls(read_table(spark, str(tables), "port_rows"), "2026-03-01").checkpoint()


@pytest.mark.parametrize("seed", [1, 2])
def test_routes_equal_a_count_of_all_parts_of_all_courses(spark, seed):
    rng = random.Random(seed)
    rows = []
    for visit in range(14):
        at = START + dt.timedelta(days=25 * visit)
        for _ in range(rng.randrange(9)):
            rows.append({"imo_number": 1 + visit % 3, "arrival_time": at, "terminal": rng.choice(["A", "B", "B", "C", None])})
            at += dt.timedelta(hours=rng.choice([0, 1, 20]))
    courses = defaultdict(list)
    for r in sorted({(r["imo_number"], r["arrival_time"], r["terminal"]) for r in rows if r["terminal"]}):
        course = courses[r[0], (r[1] - START).days // 25]
        if not course or course[-1] != r[2]:
            course.append(r[2])
    visits, vessels = Counter(), defaultdict(set)
    for (imo, _), course in courses.items():
        for part in {tuple(course[i:j]) for i in range(len(course)) for j in range(i + 2, len(course) + 1)}:
            visits[part] += 1
            vessels[part].add(imo)
    made = routes.usual_routes(calls_of(spark, rows + rows[:5]).repartition(3), 2).collect()
    assert {tuple(r.route): (r.visits, r.vessels) for r in made} == {p: (n, len(vessels[p])) for p, n in visits.items() if n >= 2}
    assert len(made) == len({tuple(r.route) for r in made}) > 1


def test_unusual_days_equal_a_plain_calculation(spark):
    rng = random.Random(5)
    days = [(START + dt.timedelta(d)).date() for d in range(80) for _ in range(rng.randrange(4) + (6 if d % 7 == 2 else 0)) if not 30 < d < 34]
    days += [(START + dt.timedelta(40)).date()] * 30
    rows = [{"terminal": "A", "arrival_time": dt.datetime(d.year, d.month, d.day, 23)} for d in days]
    rows += [{"terminal": "B", "departure_time": START}, {"terminal": None, "arrival_time": START}, {"terminal": "C"}]
    made = {(r.terminal, r.day): r for r in quality.unusual_days(calls_of(spark, rows), weeks=3).collect()}
    counts, span = Counter(days), (max(days) - min(days)).days + 1
    assert len(made) == span + 1 and not made["B", START.date()].unusual and made["B", START.date()].expected is None
    for d in (min(days) + dt.timedelta(i) for i in range(span)):
        others = [counts[o] for k in range(-3, 4) if k and min(days) <= (o := d + dt.timedelta(7 * k)) <= max(days)]
        expected = median(others)
        spread = max(1, math.sqrt(expected), median(abs(n - expected) for n in others))
        r = made["A", d]
        assert (r.events, r.expected) == (counts[d], expected) and r.deviation == pytest.approx((counts[d] - expected) / spread)
        assert r.unusual == (abs(r.deviation) > 3)
    assert made["A", (START + dt.timedelta(40)).date()].unusual


def test_store_differences(spark):
    base = {"vessel_id": "1", "arrival_time": START, "status": "x", "draft_depth": 1.5, "terminal": None}
    rows = [("sql", base), ("sql", base), ("docs", base),  # alike
            ("sql", base | {"status": "y"}), ("docs", base | {"status": "z"}),
            ("sql", base | {"vessel_id": None}), ("docs", base | {"vessel_id": None, "terminal": "A", "cargo_volume": 3}),
            ("sql", base | {"vessel_id": "2", "flag": "F"}), ("docs", base | {"vessel_id": "2", "flag": "F"}), ("docs", base | {"vessel_id": "2", "flag": "G"})]
    schema = S.ddl(S.CLEAN_PORT_DDL + ", store STRING")
    stored = spark.createDataFrame([(*({**dict.fromkeys(S.CLEAN_PORT_COLUMNS), **r}).values(), store) for store, r in rows], schema)
    made = quality.store_differences(stored).select("vessel_id", "status", "found_in", "differing")
    assert as_bag(made.collect()) == as_bag([("1", "y", "sql", []), ("1", "z", "docs", []), (None, "x", "both", ["cargo_volume", "terminal"]), ("2", "x", "both", ["flag"])])
