"""The weather at each arrival is the same however late messages come and wherever the stream stops."""

from __future__ import annotations

import datetime as dt
import json
import random

from helpers import as_bag
from quayside import schemas as S
from quayside.streaming import enrich

START = dt.datetime(2025, 1, 1)


def messages(seed: int, n: int = 160) -> list[tuple]:
    """Made-up messages of both topics whose times come in any order."""
    rng, rows = random.Random(seed), []
    for offset in range(n):
        at = START + dt.timedelta(hours=rng.randrange(24 * 12) if offset % 9 else 24 * 3)
        text = rng.choice([at.isoformat(), at.isoformat(" ", "minutes")]) if rng.random() < 0.9 else rng.choice(["junk", None])
        if offset % 3 == 0:
            value = {"timestamp": text, "temperature": rng.choice([20.5, None]), "humidity": rng.randrange(90), "condition": rng.choice(["Rain", None])}
        else:
            value = {"vessel_id": str(offset % 7), "arrival_time": text}
        sent = START + dt.timedelta(hours=offset // 20)
        rows.append(("port_traffic" if offset % 3 else "weather_realtime", offset % 2, offset, None, sent, json.dumps(value) if rng.random() < 0.95 else "{bad"))
    return rows


def expected(rows: list[tuple], hours: int) -> list[tuple]:
    def instant(text):
        try:
            return dt.datetime.fromisoformat(text)
        except (TypeError, ValueError):
            return None

    parsed = [(topic, part, offset, sent, json.loads(v) if v != "{bad" else {}) for topic, part, offset, _, sent, v in rows]
    readings = [(at, sent, part, offset, v) for topic, part, offset, sent, v in parsed if topic == "weather_realtime" and (at := instant(v.get("timestamp")))]
    made = []
    for topic, part, offset, _, v in parsed:
        if topic == "port_traffic":
            at = instant(v.get("arrival_time"))
            near = [r for r in readings if at and at - dt.timedelta(hours=hours) <= r[0] <= at]
            found = max(near, key=lambda r: r[:4]) if near else [None] * 4 + [{}]
            made.append((part, offset, v.get("vessel_id"), at, found[0], *(found[4].get(f) for f in ("temperature", "humidity", "condition"))))
    return made


def test_a_batch_join_gives_the_same_rows(spark):
    for seed, hours in ((2, 24), (3, 1), (4, 60)):
        rows = messages(seed, 120)
        table = spark.createDataFrame(rows, S.TOPIC_MESSAGE_SCHEMA)
        made = enrich.with_weather(enrich.port_arrivals(table), enrich.weather_readings(table), hours).drop("day")
        assert as_bag(made.collect()) == as_bag(expected(rows, hours))
