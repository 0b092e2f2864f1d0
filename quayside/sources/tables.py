"""Readers of landed tables and zones, always with a declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import schemas as S
from quayside.operators.sinks import read_stored

# Declared schemas of the landed inputs, by table name.
INPUT_SCHEMAS: dict[str, StructType] = {
    "port_rows": S.RAW_PORT_SCHEMA,
    "weather_rows": S.RAW_WEATHER_SCHEMA,
    "topic_messages": S.TOPIC_MESSAGE_SCHEMA,
    "feed_payloads": S.FEED_PAYLOAD_SCHEMA,
    "scraped_pages": S.SCRAPED_PAGE_SCHEMA,
    "history_lines": S.HISTORY_LINE_SCHEMA,
    "file_drops": S.FILE_DROP_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table (`<folder>/<name>.parquet`) read with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_jsonl(spark: SparkSession, paths: str | list[str], schema: StructType,
               src_column: str = "src_file") -> DataFrame:
    """Raw JSON-lines files with a declared schema (no inference pass) and their file path."""
    df = spark.read.schema(schema.__class__([f for f in schema.fields if f.name != src_column])).json(paths)
    return df.withColumn(src_column, F.col("_metadata.file_path"))


def read_available(spark: SparkSession, sources: list[tuple[str, str]], schema: StructType) -> DataFrame | None:
    """Union of whichever sources exist, by name; None when none does.

    `sources` are (format, path) pairs, format 'json' or 'parquet'. A missing path is skipped;
    any other read error is raised.
    """
    frames = []
    for fmt, path in sources:
        if fmt == "parquet":
            df = read_stored(spark, path, schema)
            if df.isEmpty():
                continue
        else:
            try:
                df = read_jsonl(spark, path, schema)
            except Exception as err:
                if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                    continue
                raise
        frames.append(df)
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
