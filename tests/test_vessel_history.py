"""Vessel periods against a plain walk along each vessel's calls, and late calls that change them."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from helpers import as_bag, norm
from quayside import schemas as S
from quayside.operators import vessel_history as H
from quayside.operators.sinks import read_stored
from quayside.plans import refresh as R
from quayside.sources.tables import read_table


def walk(calls: list[dict]) -> list[tuple]:
    """(imo, from, to, name, type, flag, calls) by going through the calls one by one."""
    made = []
    timed = [c | {"at": c["arrival_time"] or c["departure_time"]} for c in calls if c["imo_number"] and (c["arrival_time"] or c["departure_time"])]
    for imo, own in groupby(sorted(timed, key=lambda c: (c["imo_number"], c["at"])), key=lambda c: c["imo_number"]):
        moments = [(at, list(g)) for at, g in groupby(own, key=lambda c: c["at"])]
        lines = []
        for a in H.ATTRIBUTES:
            known = [min([c[a] for c in g if c[a] and c[a].strip() and c[a] not in ("UNK", "Unknown")], default=None) for _, g in moments]
            last = next((k for k in known if k), None)
            lines.append([last := k or last for k in known])
        periods = [[key, list(g)] for key, g in groupby(zip(moments, *lines), key=lambda m: m[1:])]
        starts = [g[0][0][0] for _, g in periods] + [None]
        made += [(imo, starts[i], starts[i + 1], *key, sum(len(m[0][1]) for m in g)) for i, (key, g) in enumerate(periods)]
    return made


def test_periods_equal_a_walk_along_the_calls(spark):
    rng = random.Random(8)
    pick = lambda *values: rng.choice(values)
    moment = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(days=9 * rng.randrange(40), hours=pick(0, 0, 5))
    rows = [dict.fromkeys(S.CLEAN_PORT_COLUMNS) | {
        "vessel_id": str(i), "imo_number": pick(1, 2, 3, 4, 0, None), "vessel_name": pick("A", "A", "B", "Unknown", " ", None), "vessel_type": pick("T", None, "UNK"),
        "flag": pick("X", "X", "X", "Y", None, "unk"), "arrival_time": pick(moment(), moment(), None), "departure_time": pick(moment(), None)} for i in range(300)]
    calls = spark.createDataFrame([tuple(r.values()) for r in rows], S.CLEAN_PORT_SCHEMA).repartition(3)
    made = H.vessel_periods(calls).select("imo_number", "valid_from", "valid_to", *H.ATTRIBUTES, "calls")
    assert as_bag(made.collect()) == as_bag(walk(rows))
    assert H.vessel_periods(calls.limit(0)).count() == 0


def test_late_calls_correct_stored_periods_and_every_fact_has_one(spark, tables, scratch):
    port = read_table(spark, str(tables), "port_rows")
    lake, late = R.Lake(f"{scratch}/lake"), F.crc32(F.coalesce("arrival_time", F.lit(""))) % 3 == 0
    R.refresh_warehouse(spark, port.where(~late), None, lake, "2026-03-01", vessel_history=True)
    R.refresh_warehouse(spark, port.where(late), None, lake, "2026-03-02")
    stored = read_stored(spark, lake.table("dim_vessel_history"), H.HISTORY_SCHEMA)
    calls = R.read_clean_port(spark, lake)
    got = as_bag(stored.select("imo_number", "valid_from", "valid_to", *H.ATTRIBUTES, "calls").collect())
    assert got == as_bag(walk([{k: norm(v) for k, v in r.asDict().items()} for r in calls.collect()]))

    events = read_stored(spark, lake.table("event_vessel_periods"), H.EVENT_PERIODS_SCHEMA)
    facts = R.read_star(spark, lake).fact.join(events, "event_id").join(stored, "period_key")
    assert facts.count() == events.count() == stored.agg(F.sum("calls")).first()[0]
    top = H.top_vessels(R.read_star(spark, lake).fact, events, stored, "2025-01-01", "2025-12-31", 1000)
    spans = {imo: [] for imo, *_ in got}
    for imo, start, end, *names, _ in got:
        spans[imo].append((start, end, tuple(names)))
    counts = Counter()
    for c in calls.collect():
        at = norm(c.arrival_time or c.departure_time)
        if c.imo_number and at and at.year == 2025:
            counts[next(names for start, end, names in spans[c.imo_number] if start <= at and (end is None or at < end))] += 1
    assert {(r.vessel, r.type, r.flag): r.visits for r in top.collect()} == counts

    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    assert facts.where((day < F.to_date("valid_from")) | (day > F.to_date("valid_to"))).isEmpty()
