"""Consecutive numbers for the rows of a table, from each partition's row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import sized_broadcast

#: Runs of equal groups are broadcast only up to this number.
MOST_BROADCAST = 100_000


def number_rows(rows: DataFrame, group_col: str | None = None, order_cols: tuple[str, ...] = (), number_col: str = "position") -> DataFrame:
    """The rows with `number_col`: their place among those of equal group, from 0, in the order given.

    Nulls come first and form a group of their own. Rows are sorted over all partitions, so a group
    of any size is spread; only one count per partition and group is brought together. Equal rows stay
    in the order they are stored in, and so do all rows if there is no group. Sorting reads the rows
    twice, so store them first.
    """
    group, stored = F.col(group_col) if group_col else F.lit(0), F.monotonically_increasing_id()
    ordered = rows.withColumn("_at", stored).orderBy(group_col, *order_cols, "_at") if group_col else rows
    placed = ordered.checkpoint().withColumns({"_part": F.spark_partition_id(), "_at": stored})
    runs = placed.groupBy("_part", group.alias("_group")).agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(F.col("_part").alias("_run_part"), "_group", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"))
    shifts = sized_broadcast(shifts.checkpoint(), MOST_BROADCAST)
    same = (F.col("_part") == F.col("_run_part")) & group.eqNullSafe(F.col("_group"))
    return placed.join(shifts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(number_col))
