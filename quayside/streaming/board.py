"""The live board: each vessel's last known state, kept current from the port topic."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import schemas as S
from quayside.functions import columns as C
from quayside.operators.sinks import read_stored
from quayside.sources.messages import PORT_TOPIC, decode_port_messages
from quayside.streaming.landing import PORT_INTERVAL, read_topic

COPIED = ["vessel_name", "imo_number", "port_zone", "terminal", "status"]
BOARD_DDL = ("vessel_id STRING, vessel_name STRING, imo_number BIGINT, port_zone STRING, terminal STRING, "
             "status STRING, first_seen TIMESTAMP, last_seen TIMESTAMP")
POSITION = ["msg_time", "msg_partition", "msg_offset"]
STORED_SCHEMA = S.ddl(f"{BOARD_DDL}, msg_time TIMESTAMP, msg_partition INT, msg_offset BIGINT, vessel_group INT, version BIGINT")
BOARD_COLUMNS = S.ddl(BOARD_DDL).fieldNames()
# A batch rewrites the groups of its own vessels only.
VESSEL_GROUPS = 256


def latest_states(messages: DataFrame) -> DataFrame:
    """One row per vessel id from its latest message, of a table of messages.

    The latest has the greatest arrival time, then message time, partition and offset, so the
    order in which messages come doesn't matter. Messages without a vessel id or a valid arrival
    time are left out.
    """
    seen = decode_port_messages(messages).withColumn("last_seen", C.parse_instant("arrival_time")).where(
        "vessel_id IS NOT NULL AND last_seen IS NOT NULL")
    return _merged(seen.withColumn("first_seen", F.col("last_seen")))


def _merged(states: DataFrame) -> DataFrame:
    latest = states.groupBy("vessel_id").agg(F.max(F.struct("last_seen", *POSITION, *COPIED)).alias("latest"), F.min("first_seen").alias("first_seen"))
    return latest.select("vessel_id", *[f"latest.{name}" for name in COPIED], "first_seen", "latest.last_seen", *[f"latest.{name}" for name in POSITION])


def _newest(spark: SparkSession, board: str, groups: list[int] | None = None, before: int | None = None) -> DataFrame:
    """The stored states, each group of vessels in its newest version."""
    stored = read_stored(spark, board, STORED_SCHEMA)
    stored = stored if groups is None else stored.where(F.col("vessel_group").isin(groups) & (F.col("version") < before))
    newest = stored.groupBy("vessel_group").agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(newest), ["vessel_group", "version"])  # one row per group


def keep_board(spark: SparkSession, board: str, checkpoint: str, path: str | None = None,
               kafka: dict[str, str] | None = None, drain: bool = True, files_per_batch: int | None = None,
               interval: str = PORT_INTERVAL) -> StreamingQuery:
    """Keep the board at `board` current after every micro-batch.

    A batch writes a new version of the groups whose vessels it names, from their last version and its
    own messages; readers take the newest version of each group, so they always find a whole board.
    A batch that is repeated writes its version again. The board belongs to its checkpoint. Versions
    that this query wrote are removed once two newer ones exist.
    """
    written: dict[int, list[int]] = {}

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        group = F.pmod(F.xxhash64("vessel_id"), F.lit(VESSEL_GROUPS)).cast("int")
        states = latest_states(batch).withColumn("vessel_group", group).checkpoint()
        groups = [r[0] for r in states.select("vessel_group").distinct().collect()]
        held = _newest(session, board, groups, batch_id).select(states.columns)
        merged = _merged(states.unionByName(held)).withColumns({"vessel_group": group, "version": F.lit(batch_id)})
        (merged.repartition("vessel_group").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("vessel_group", "version").parquet(board))
        for number in groups:
            versions = written.setdefault(number, [])
            versions.append(batch_id)
            if len(versions) > 2:
                _remove(session, posixpath.join(board, f"vessel_group={number}", f"version={versions.pop(0)}"))

    query = read_topic(spark, PORT_TOPIC, path, kafka, files_per_batch).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if drain else query.trigger(processingTime=interval)).start()


def _remove(spark: SparkSession, folder: str) -> None:
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """One row per vessel with its last known state."""
    return _newest(spark, board).select(BOARD_COLUMNS)
