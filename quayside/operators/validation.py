"""Quality gate for landed port rows: which rules a row breaks, and how often each file breaks them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import columns as C

NUMBER_FIELDS = ("imo_number", "draft_depth", "quay_number", "cargo_volume", "operation_duration", "delay_minutes")
MEASURES = ("draft_depth", "cargo_volume", "operation_duration")
TIMES = ("arrival_time", "departure_time")


def _present(name: str) -> Column:
    """Not null, blank, 'NaN' or 'NaT'."""
    return ~F.coalesce(F.lower(C.strip_space(name)), F.lit("")).isin("", "nan", "nat")


def _any(conditions) -> Column:
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def port_row_rules() -> dict[str, Column]:
    """Rule name to the condition, never null, under which a landed port row breaks it."""
    arrival, departure = (C.parse_instant(name) for name in TIMES)
    return {
        "missing_id": ~_present("vessel_id"),
        "missing_time": ~_present("arrival_time") & ~_present("departure_time"),
        "bad_time": _any(_present(name) & C.parse_instant(name).isNull() for name in TIMES),
        "bad_number": _any(_present(name) & ~F.col(name).rlike(C.NUMBER) for name in NUMBER_FIELDS),
        "bad_boolean": _present("pilot_required") & C.to_boolean("pilot_required").isNull(),
        "negative_value": _any(F.coalesce(C.to_double(name) < 0, F.lit(False)) for name in MEASURES),
        "time_order": F.coalesce(departure < arrival, F.lit(False)),
    }


def with_broken_rules(rows: DataFrame) -> DataFrame:
    """The rows with `broken_rules`, the names of all rules each breaks (empty for a sound row)."""
    names = [F.when(broken, F.lit(rule)) for rule, broken in port_row_rules().items()]
    return rows.withColumn("broken_rules", F.array_compact(F.array(*names)))


def split_port_rows(rows: DataFrame, accepted: str, quarantine: str) -> DataFrame:
    """Write sound rows unchanged to `accepted`, the others with their `broken_rules` to `quarantine`.

    The rows are read and checked once; returns them with their `broken_rules`.
    """
    checked = with_broken_rules(rows).checkpoint()
    checked.where(F.size("broken_rules") == 0).drop("broken_rules").write.parquet(accepted)
    checked.where(F.size("broken_rules") > 0).write.parquet(quarantine)
    return checked


def failures_per_file(checked: DataFrame) -> DataFrame:
    """One row per landed file and rule it breaks: the failing rows and all rows of the file.

    Takes the rows with their `broken_rules`.
    """
    rules = port_row_rules()
    counts = checked.groupBy("src_file").agg(
        F.count("*").alias("total_rows"), *[F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in rules])
    entries = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failing_rows")) for rule in rules]
    return counts.select("src_file", "total_rows", F.inline(F.array(*entries))).where("failing_rows > 0").select(
        "src_file", "rule", "failing_rows", "total_rows")
