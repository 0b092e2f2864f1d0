"""A refresh that stops anywhere is made good by the next one; archived messages lose nothing."""

from __future__ import annotations

import pytest

from quayside.plans import feeds
from quayside.plans import refresh as R
from quayside.sources.tables import read_table


@pytest.mark.parametrize("step", ["read_clean_port", "read_star", "replace_partitions"])
def test_a_stopped_refresh_is_completed_by_a_later_one(spark, tables, scratch, monkeypatch, step):
    port, weather = (read_table(spark, str(tables), n) for n in ("port_rows", "weather_rows"))
    lake = R.Lake(f"{scratch}/lake")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(R, step, stop)
        R.refresh_warehouse(spark, port, weather, lake, "2026-03-01 00:00:00")
    R.refresh_warehouse(spark, port, weather, lake, "2026-03-04 12:00:00")
    star, calls = R.read_star(spark, lake), R.read_clean_port(spark, lake)
    assert star.fact.count() == calls.count() > 0
    assert star.dim_vessel.count() == calls.where("imo_number is not null").select("imo_number").distinct().count()


def test_messages_with_line_breaks_are_archived(spark, scratch):
    # Made-up messages: two span lines, two are equal.
    values = ['{"vessel_id":\n"1"}', '{"vessel_id":"2"}', '{"vessel_id":"2"}', '{\r\n"vessel_id":"3"}', "{bad"]
    rows = [("port_traffic", 0, i, None, None, v) for i, v in enumerate(values)]
    schema = "topic string, msg_partition int, msg_offset bigint, msg_key binary, msg_time timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/topic_messages.parquet")
    archived = feeds.run_archive_topic_messages(spark, scratch).collect()
    assert sorted((r.msg_offset, r.line) for r in archived) == [
        (0, '{"vessel_id": "1"}'), (1, '{"vessel_id":"2"}'), (2, '{"vessel_id":"2"}'), (3, '{ "vessel_id":"3"}')]
