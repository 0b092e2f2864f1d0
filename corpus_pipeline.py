"""From raw documents to training sequences, in stages that each can be rerun from the last one's files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import lines, packing, personal, quality, simhash
from quayside.session import new_run_dir
from quayside.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that break the quality rules or lie far from those labelled good."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the runs of lines that an earlier document holds."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return personal.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each writes its result to the shared folder."""
    docs, work = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(work, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
