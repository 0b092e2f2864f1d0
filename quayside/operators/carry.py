"""Values carried along a vessel's or terminal's time line, however long it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carry_last(rows: DataFrame, key: str, time: str, values: dict[str, str], before: bool = False, backward: bool = False) -> DataFrame:
    """The rows with, for each new column, the last known value of another one up to their time.

    With `before`, a row's own value doesn't count; with `backward`, time runs the other way. Times
    must differ within a key. Each month of a key is scanned on its own and gets what earlier months
    leave, so a key that holds a large share of the rows is still spread over many tasks.
    """
    month = F.date_trunc("month", time)
    pick, order = (F.min_by, F.desc) if backward else (F.max_by, F.asc)
    left = rows.groupBy(F.col(key).alias("_key"), month.alias("_month")).agg(
        *(pick(F.col(old), F.when(F.col(old).isNotNull(), F.col(time))).alias(f"_{new}") for new, old in values.items()))
    earlier = Window.partitionBy("_key").orderBy(order("_month")).rowsBetween(Window.unboundedPreceding, -1)
    left = left.select("_key", "_month", *(F.last(f"_{new}", ignorenulls=True).over(earlier).alias(f"_{new}") for new in values))
    here = Window.partitionBy("_key", "_month").orderBy(order(time)).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    joined = rows.join(left, (F.col(key) == F.col("_key")) & (month == F.col("_month")))
    return joined.select(*rows.columns, *(F.coalesce(F.last(old, ignorenulls=True).over(here), F.col(f"_{new}")).alias(new) for new, old in values.items()))
