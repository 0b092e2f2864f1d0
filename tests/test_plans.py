"""Physical plans: ranges prune partitions, small dimensions broadcast, no Python in the plans."""

from __future__ import annotations

import re

import pytest

from quayside.operators.warehouse import dim_weather, fact_port_events
from quayside.plans import feeds, runs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_range_prunes_fact_partitions_and_broadcasts_weather(spark, tables, capsys):
    df = runs.run_delay_by_weather(spark, str(tables))
    df.collect()
    text = plan_text(df, capsys)
    assert "PartitionFilters: [isnotnull(date_key" in text and "date_key#" in text
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<weather_key:bigint,delay_minutes:int>" in text


def test_seasonal_questions_broadcast_the_calendar(spark, tables, capsys):
    df = runs.run_monthly_breakdown(spark, str(tables))
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df, capsys)


@pytest.mark.parametrize("job", [
    runs.run_weather_delay_flagship, runs.run_top_vessels, runs.run_clean_port_calls,
    feeds.run_collect_schedule_feed, feeds.run_conform_history_files,
    feeds.run_decode_port_messages,
])
def test_no_python_in_plans(spark, tables, capsys, job):
    text = plan_text(job(spark, str(tables)), capsys)
    assert not [step for step in ("PythonUDF", "EvalPython", "InArrow", "InPandas") if step in text]


def test_constraints_read_the_fact_once_and_facts_join_no_vessels(spark, tables, capsys):
    text = plan_text(runs.run_check_warehouse_constraints(spark, str(tables)), capsys)
    scans = [part for part in text.split("\n\n") if "Scan parquet" in part and "Location" in part and "fact_port_events" in part]
    assert len(scans) == 1
    calls = runs.run_clean_port_calls(spark, str(tables))
    weather = dim_weather(runs.run_clean_weather(spark, str(tables)))
    facts = plan_text(fact_port_events(calls, weather, check_sizes=False), capsys)
    assert len(re.findall(r"^\(\d+\) \w*Join\b", facts, re.M)) == 1


def test_hot_key_is_reduced_before_the_shuffle(spark, capsys):
    from pyspark.sql import functions as F

    from quayside.operators.dedup import keep_smallest

    # Rows made up for the test: key 0 holds a third of them, with null and repeated values.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997).alias("k"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") * 31) % 101).alias("a"),
        (F.col("id") % 13).alias("b"),
    ).repartition(8)
    got = keep_smallest(df, ["k"], ["a", "b"])
    rows = {r.k: (r.a, r.b) for r in got.collect()}
    brute = {}
    for r in df.collect():
        cand = (r.a is None, r.a, r.b)
        best = brute.get(r.k)
        if best is None or cand < best:
            brute[r.k] = cand
    assert rows == {k: (v[1], v[2]) for k, v in brute.items()}
    text = plan_text(got, capsys)
    assert "partial_min" in text and "Exchange" in text


def test_wide_calls_are_ranked_and_reduced_before_the_shuffle(spark, capsys):
    from pyspark.sql import functions as F

    from quayside.operators.cleaning import clean_port_calls
    from quayside.operators.dedup import keep_first, keep_smallest

    # Rows made up for the test: the missing key holds a third of them, and many tie on the order.
    df = spark.range(3_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 97).alias("k"),
        F.when(F.col("id") % 7 > 0, (F.col("id") * 31) % 11).alias("a"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 13).alias("carried"),
    ).repartition(8)
    assert sorted(map(str, keep_first(df, ["k"], ["a"]).collect())) == sorted(map(str, keep_smallest(df, ["k"], ["a"]).collect()))
    text = plan_text(clean_port_calls(spark.createDataFrame([("1", "A")], "vessel_id string, status string"), "2026-03-01"), capsys)
    steps = re.findall(r"^\(\d+\) (\w+)", text, re.M)
    assert "SortAggregate" not in steps
    first, last = (i for i, step in enumerate(steps) if step == "WindowGroupLimit")
    assert first < steps.index("Exchange") < last
