"""Staging stores and the warehouse database, through Spark's own connectors.

Reads are partitioned: a JDBC table is split on a numeric column into `partitions` ranges read
in parallel, with a fetch size, instead of one query streaming the whole table through one
task. The document store uses the Spark connector (`mongodb` format) when its package is on
the classpath; saved JSON exports of a collection read the same way through `read_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, fetch_size: int = 10_000, columns: list[str] | None = None) -> DataFrame:
    """A whole table (or its `columns`), read in `partitions` parallel ranges of `column`."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if column is not None and lower is not None and upper is not None:
        df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns) if columns else df


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append to (or, with mode 'overwrite', drop and recreate) a database table."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_documents(spark: SparkSession, source: str, schema: StructType, connector_options: dict[str, str] | None = None) -> DataFrame:
    """A document collection: through the connector when options are given, else a JSON export.

    Dates become ISO text and object ids become text, as the raw zone stores them.
    """
    if connector_options:
        df = spark.read.format("mongodb").options(**connector_options).schema(schema).load()
    else:
        df = spark.read.schema(schema).json(source)
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "date"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif field.dataType.typeName() == "struct":
            c = F.to_json(c)
        out.append(c.alias(field.name))
    return df.select(*out)


def write_documents(df: DataFrame, connector_options: dict[str, str], mode: str = "append") -> None:
    """Replace ('overwrite') or extend ('append') a document collection through the connector."""
    df.write.format("mongodb").options(**connector_options).mode(mode).save()


def snapshot_to_raw(df: DataFrame, path: str, run_date: str, max_records: int = 1000) -> None:
    """Land a whole staging table as JSON-lines chunks for one run date; a rerun overwrites it."""
    (df.withColumn("run_date", F.to_date(F.lit(run_date)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records).option("ignoreNullFields", "false")
     .partitionBy("run_date").json(path))
