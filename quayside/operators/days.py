"""Choosing the rows of certain days, so that partitions of other days are not read."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A choice of days becomes at most so many spans in a filter.
MOST_SPANS = 50


def day_spans(days: Iterable[_dt.date | None]) -> list[tuple[_dt.date, _dt.date]]:
    """Spans (first day, last day) that cover the given days.

    Beyond MOST_SPANS those with the smallest gaps are joined, so they may hold a few more days.
    """
    dated = sorted({d for d in days if d is not None})
    gaps = sorted(range(1, len(dated)), key=lambda i: dated[i - 1] - dated[i])[:MOST_SPANS - 1]
    cuts = [0, *sorted(i for i in gaps if (dated[i] - dated[i - 1]).days > 1), len(dated)]
    return [(dated[lo], dated[hi - 1]) for lo, hi in zip(cuts, cuts[1:]) if lo < hi]


def in_spans(spans: list[tuple[_dt.date, _dt.date]], name: str = "date") -> Column:
    """Whether a day lies in one of the spans; partition columns are pruned by it."""
    found = F.lit(False)
    for first, last in spans:
        found = found | F.col(name).between(F.lit(first), F.lit(last))
    return found


def on_days(days: Iterable[_dt.date | None], name: str = "date") -> Column:
    """Whether a day lies in the spans that cover `days`, in which None stands for a missing day."""
    found = in_spans(day_spans(days), name)
    return found | F.col(name).isNull() if None in days else found


def listed_days(rows: DataFrame, day: Column | str) -> list:
    """The distinct days of a table, of which the calendar has few."""
    return [r[0] for r in rows.select(day).distinct().collect()]
