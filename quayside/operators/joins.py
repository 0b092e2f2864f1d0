"""Key lookups against dimensions, with broadcast only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when `df` has at most `max_rows` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int | None) -> DataFrame:
    """`df` marked for broadcast when it is proven to hold at most `max_rows` rows.

    Beyond the bound (or with no bound) the join is left to Spark, which picks a shuffle join
    and still switches to a broadcast at run time when AQE measures the side as small.
    """
    if max_rows is not None and fits(df, max_rows):
        return F.broadcast(df)
    return df


def lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
           max_rows: int | None = None) -> DataFrame:
    """Left join adding the dimension's other columns; unmatched or null keys give nulls."""
    side = sized_broadcast(dim, max_rows)
    if left_key == dim_key:
        return left.join(side, on=left_key, how="left")
    return left.join(side, left[left_key] == side[dim_key], "left").drop(side[dim_key])


def star_join(fact: DataFrame, dim: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """Inner join of facts to one dimension by surrogate key; facts with a null key drop out."""
    return fact.join(sized_broadcast(dim, max_rows), on=key, how="inner")
