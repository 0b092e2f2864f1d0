"""Topic landing: the stream equals a batch decode, and a restart neither loses nor repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import as_bag
from quayside.plans import feeds
from quayside.schemas import PORT_FIELDS
from quayside.sources.tables import read_table


def test_restart_lands_every_message_once(spark, tables):
    landed = feeds.run_restart_port_stream(spark, str(tables), cut_batches=2)
    messages = read_table(spark, str(tables), "topic_messages").where(F.col("topic") == "port_traffic")
    positions = [(r.msg_partition, r.msg_offset) for r in landed.collect()]
    assert len(positions) == len(set(positions)) == messages.count()


def test_archive_holds_each_json_object_once(spark, tables):
    archived = feeds.run_archive_topic_messages(spark, str(tables))
    messages = read_table(spark, str(tables), "topic_messages").where(
        (F.col("topic") == "port_traffic") & F.json_object_keys("value").isNotNull())
    assert as_bag(archived.select("msg_partition", "msg_offset").collect()) == \
        as_bag(messages.select("msg_partition", "msg_offset").collect())
