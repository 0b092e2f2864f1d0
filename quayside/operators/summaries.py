"""Small tables of daily figures kept beside the facts, and the dashboard answers they give.

Both hold one row per day and member, so a range of any length adds up few rows instead of
scanning its facts. Each row depends on the facts of its own day only; a refresh therefore renews
just the days it touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.analytics import DEFAULT_END, DEFAULT_START, in_range, top_groups
from quayside.operators.joins import sized_broadcast
from quayside.operators.warehouse import MAX_TERMINALS
from quayside.schemas import ddl

DAILY_TOTALS_SCHEMA = ddl("""
date_key INT, breakdown STRING, member STRING, events BIGINT, cargo BIGINT, delay BIGINT,
delay_events BIGINT, duration DOUBLE, duration_events BIGINT
""")
TERMINAL_DAYS_SCHEMA = ddl("date_key INT, terminal_key BIGINT, events BIGINT, delays BINARY, durations BINARY, vessels BINARY")

# Accuracy of the stored sketches: ranks to about 0.3 percent, distinct vessels to about 1 percent.
QUANTILE_SIZE = 1024
DISTINCT_BITS = 14


def daily_totals(facts: DataFrame) -> DataFrame:
    """Counts and sums per day and terminal, vessel or traffic type; every breakdown covers all facts."""
    members = {"terminal": "terminal_key", "vessel": "vessel_key", "traffic_type": "traffic_type"}
    each = F.array(*(F.struct(F.lit(name).alias("breakdown"), F.col(c).cast("string").alias("member")) for name, c in members.items()))
    rows = facts.select("date_key", "cargo_volume", "delay_minutes", "operation_duration_hours", F.inline(each))
    return rows.groupBy("date_key", "breakdown", "member").agg(
        F.count("*").alias("events"), F.sum("cargo_volume").alias("cargo"),
        F.sum("delay_minutes").alias("delay"), F.count("delay_minutes").alias("delay_events"),
        F.sum("operation_duration_hours").alias("duration"), F.count("operation_duration_hours").alias("duration_events"))


def terminal_days(facts: DataFrame) -> DataFrame:
    """Sketches of the delays, durations and vessels of every terminal and day."""
    return facts.where("terminal_key IS NOT NULL").groupBy("date_key", "terminal_key").agg(
        F.count("*").alias("events"), F.kll_sketch_agg_bigint(F.col("delay_minutes").cast("bigint"), QUANTILE_SIZE).alias("delays"),
        F.kll_sketch_agg_double("operation_duration_hours", QUANTILE_SIZE).alias("durations"),
        F.hll_sketch_agg("vessel_key", DISTINCT_BITS).alias("vessels"))


#: Each stored table of daily figures: how it is made from facts, and its columns.
DAY_TABLES = {"daily_totals": (daily_totals, DAILY_TOTALS_SCHEMA), "terminal_days": (terminal_days, TERMINAL_DAYS_SCHEMA)}


def _of(totals: DataFrame, breakdown: str, start: object, end: object) -> DataFrame:
    return in_range(totals, start, end).where(F.col("breakdown") == breakdown)


def total_events(totals: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _of(totals, "traffic_type", start, end).agg(F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"))


def daily_average_delay(totals: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    days = _of(totals, "traffic_type", start, end).groupBy("date_key").agg((F.try_divide(F.sum("delay"), F.sum("delay_events"))).alias("average_delay"))
    return days.where("average_delay IS NOT NULL").select(C.key_to_date("date_key").alias("time"), "average_delay").orderBy("time")


def top_terminals(totals: DataFrame, dim_terminal: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    sums = _of(totals, "terminal", start, end).groupBy(F.col("member").cast("bigint").alias("terminal_key")).agg(
        *(F.sum(c).alias(c) for c in ("events", "cargo", "delay", "delay_events", "duration", "duration_events")))
    named = sums.join(sized_broadcast(dim_terminal, MAX_TERMINALS), "terminal_key")
    answer = named.select(F.col("terminal_name").alias("terminal"), "operator", F.col("events").alias("total_events"), F.col("cargo").alias("total_cargo"),
                          F.try_divide("duration", "duration_events").alias("avg_operation_duration"), F.try_divide("delay", "delay_events").alias("avg_delay_min"))
    return top_groups(answer, "total_events", ["terminal", "operator"], k)


def service_levels(days: DataFrame, dim_terminal: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per terminal over a range: median and 90th percentile of delay and duration, and distinct vessels."""
    merged = in_range(days, start, end).groupBy("terminal_key").agg(
        F.sum("events").alias("events"), F.kll_merge_agg_bigint("delays", QUANTILE_SIZE).alias("delays"),
        F.kll_merge_agg_double("durations", QUANTILE_SIZE).alias("durations"), F.hll_union_agg("vessels").alias("vessels"))

    def percentile(kind: str, sketch: str, rank: float) -> Column:
        size, quantile = getattr(F, f"kll_sketch_get_n_{kind}"), getattr(F, f"kll_sketch_get_quantile_{kind}")
        return F.when(size(sketch) > 0, quantile(sketch, F.lit(rank))).cast("double")

    named = merged.join(sized_broadcast(dim_terminal, MAX_TERMINALS), "terminal_key")
    return named.select(F.col("terminal_name").alias("terminal"), "events",
                        percentile("bigint", "delays", 0.5).alias("delay_p50"), percentile("bigint", "delays", 0.9).alias("delay_p90"),
                        percentile("double", "durations", 0.5).alias("duration_p50"), percentile("double", "durations", 0.9).alias("duration_p90"),
                        F.hll_sketch_estimate("vessels").alias("vessels"))
