"""What the shared steps store and hold: it must stay small beside the rows they handle."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from quayside.plans import refresh
from quayside.schemas import TOPIC_MESSAGE_SCHEMA


def _bytes_in(folder: str) -> int:
    return sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())


def test_a_cleaned_batch_takes_no_more_room_than_the_clean_zone(spark, tmp_path):
    # Made-up calls, all of one day.
    rows = spark.range(20_000).select(
        F.concat(F.lit("V"), "id").alias("vessel_id"), F.lit("2026-01-01T05:00:00").alias("arrival_time"),
        F.lit("Test vessel").alias("vessel_name"), F.lit("raw/historical/port_sql/2026-01-01/a").alias("src_file"))
    shared = spark.conf.get("spark.checkpoint.dir")
    before = _bytes_in(shared)
    counts = refresh.clean_port_job(spark, rows, f"{tmp_path}/port", "2026-01-02 00:00:00")
    assert counts.counts["inserted"] == 20_000
    assert _bytes_in(shared) - before < 2 * _bytes_in(f"{tmp_path}/port")


def test_a_first_load_stores_its_rows_once(spark, tmp_path):
    # Made-up calls of three days, one of them landed twice.
    rows = spark.createDataFrame([("V1", "2026-01-01T05:00:00"), ("V1", "2026-01-01T05:00:00"), ("V2", "2026-01-02T05:00:00"), ("V3", None)],
                                 "vessel_id string, arrival_time string")
    shared = spark.conf.get("spark.checkpoint.dir")
    before = _bytes_in(shared)
    first = refresh.clean_port_job(spark, rows, f"{tmp_path}/port", "2026-01-03 00:00:00")
    assert _bytes_in(shared) == before
    assert sorted(first.days) == [dt.date(2026, 1, day) for day in (1, 2, 3)]
    assert [first.counts[stage] for stage in ("union", "deduplicated", "inserted")] == [4, 3, 3]
    again = refresh.clean_port_job(spark, rows, f"{tmp_path}/port", "2026-01-03 00:00:00")
    assert sorted(again.days) == sorted(first.days)
    assert [again.counts[stage] for stage in ("union", "deduplicated", "inserted")] == [4, 3, 0]


def test_python_workers_get_small_batches_of_long_rows(spark):
    pages = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("html"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    found = [row["size"] for row in pages.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
