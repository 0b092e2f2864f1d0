"""Deterministic deduplication.

`keep_smallest` keeps one row per key, the smallest by a list of columns (ascending, nulls last).
It is one grouped `min` over a struct, so Spark aggregates partially on the map side before the
shuffle: a key that holds a third of all rows is reduced to one row per input partition before
it moves, and no task ever holds a whole group.

`keep_first` gives the same rows by rank. It suits wide rows, which a struct would copy several times.
Spark keeps only the first of each key in every input partition before the shuffle, so a hot key
is reduced there too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import ordering_struct


def keep_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per `keys` (nulls compare equal): the smallest by `order`, nulls last.

    `columns` is the output column order (default: the input's). Columns outside `keys` and
    `order` are carried along; when two rows tie on `order` they are taken from the same row.
    """
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys and c not in order]
    order_key = ordering_struct(order)
    payload = F.struct(*[F.col(c) for c in carried]) if carried else F.lit(None)
    best = F.min(F.struct(order_key.alias("o"), payload.alias("p"))).alias("best")
    reduced = df.groupBy(*keys).agg(best)
    picks = {c: F.col(f"best.o.v{i}") for i, c in enumerate(order)}
    picks.update({c: F.col(f"best.p.{c}") for c in carried})
    picks.update({c: F.col(c) for c in keys})
    return reduced.select(*[picks[c].alias(c) for c in columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of `keep_smallest`, found by rank. The hash of the key spares comparing its texts."""
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys and c not in order]
    ranked = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *[F.col(c).asc_nulls_last() for c in order], *[F.col(c).asc_nulls_first() for c in carried])
    return df.withColumn("_rank", F.row_number().over(ranked)).where("_rank = 1").select(*columns)
