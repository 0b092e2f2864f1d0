"""Writers of the lake and the warehouse.

Every writer is idempotent for a rerun: appends skip keys already stored, replacements touch
only the partitions present in the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Microsecond ISO times with an explicit UTC offset, so exports round-trip exactly.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def find_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A stored table, or None when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty typed table when nothing has been written yet."""
    found = find_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def new_rows(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `incoming` whose key is not stored yet; nulls compare equal."""
    renamed = stored.select(*[F.col(k).alias(f"__stored_{k}") for k in keys])
    cond = [incoming[k].eqNullSafe(renamed[f"__stored_{k}"]) for k in keys]
    return incoming.join(renamed, on=cond, how="left_anti")


def append_new(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
               schema: StructType, partition_by: str | None = None,
               max_records_per_file: int = 1_000_000) -> DataFrame:
    """Append the rows of `incoming` whose key is not in the table at `path`.

    Returns the DataFrame that was written (re-evaluating it after the write yields nothing new,
    since the keys are then stored). Rows are clustered by the partition column before the write
    with a rebalance hint, so each partition gets few files while AQE splits a skewed date
    (one day holding a large share of rows) across several tasks instead of one.
    """
    stored = read_stored(spark, path, schema)
    fresh = new_rows(incoming.select(*schema.fieldNames()), stored, keys)
    writer_input = fresh.hint("rebalance", partition_by) if partition_by else fresh
    writer = writer_input.write.mode("append").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return fresh


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in `df` (the null partition included); keep the rest."""
    (df.hint("rebalance", partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def write_jsonl(df: DataFrame, path: str, max_records: int = 1000, mode: str = "overwrite") -> None:
    """JSON lines with null fields kept, microsecond ISO times and unescaped UTF-8 text."""
    (df.write.mode(mode)
     .option("maxRecordsPerFile", max_records)
     .option("ignoreNullFields", "false")
     .option("timestampFormat", ISO_MICROS)
     .option("encoding", "UTF-8")
     .json(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    (df.write.mode(mode).option("header", "true")
     .option("timestampFormat", ISO_MICROS)
     .option("encoding", "UTF-8")
     .csv(path))


def export_csv_jsonl(df: DataFrame, csv_path: str, jsonl_path: str) -> bool:
    """Export the same rows as CSV with a header and as JSON lines; write nothing when empty."""
    if df.isEmpty():
        return False
    write_csv(df, csv_path)
    write_jsonl(df, jsonl_path, max_records=1_000_000)
    return True


def insert_ignore(spark: SparkSession, incoming: DataFrame, path: str, key: str,
                  schema: StructType, order: Sequence[str]) -> DataFrame:
    """Insert-only load keyed by `key`: unseen keys are added once, stored rows always win.

    Rows with a null key are skipped; among several incoming rows of one unseen key the
    smallest by `order` (nulls last) is inserted.
    """
    from quayside.operators.dedup import keep_smallest

    candidates = keep_smallest(incoming.where(F.col(key).isNotNull()), [key], order,
                               schema.fieldNames())
    return append_new(spark, candidates, path, [key], schema)
