"""Reading landed files: JSON-lines snapshots, the realtime Parquet zone and a drop folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import as_bag
from quayside import schemas as S
from quayside.operators.cleaning import clean_port_calls
from quayside.plans import refresh as R
from quayside.sources.tables import read_available, read_table


def land_port_files(spark, tables, root):
    """Write the landed port rows back as the two raw zones: JSON lines and realtime Parquet."""
    rows = read_table(spark, str(tables), "port_rows")
    hist = rows.where(F.col("src_file").startswith("raw/historical/")).drop("src_file")
    real = rows.where(F.col("src_file").startswith("raw/realtime/")).drop("src_file")
    hist.write.option("ignoreNullFields", "false").json(f"{root}/raw/historical/port")
    real.write.parquet(f"{root}/raw/realtime/port")
    return rows


def test_both_zones_clean_like_the_table(spark, tables, scratch):
    rows = land_port_files(spark, tables, scratch)
    both = read_available(spark, [("json", f"{scratch}/raw/historical/port/*.json"),
                                  ("parquet", f"{scratch}/raw/realtime/port")], S.RAW_PORT_SCHEMA)
    assert both is not None and both.count() == rows.count()
    cols = [c for c in S.CLEAN_PORT_COLUMNS if c != "ingestion_timestamp"]
    got = clean_port_calls(both, "2026-03-01").select(*cols)
    expected = clean_port_calls(rows, "2026-03-01").select(*cols)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_missing_zones_are_skipped_and_none_writes_nothing(spark, tables, scratch):
    land_port_files(spark, tables, scratch)
    only_hist = read_available(spark, [("json", f"{scratch}/raw/historical/port/*.json"),
                                       ("parquet", f"{scratch}/nowhere")], S.RAW_PORT_SCHEMA)
    assert only_hist is not None and only_hist.count() > 0
    nothing = read_available(spark, [("json", f"{scratch}/missing/*.json"),
                                     ("parquet", f"{scratch}/nowhere")], S.RAW_PORT_SCHEMA)
    assert nothing is None
    lake = R.Lake(f"{scratch}/lake")
    counts = R.clean_port_job(spark, nothing, lake.clean_port, "2026-03-01")
    assert counts.counts == {} and not os.path.exists(lake.clean_port)
