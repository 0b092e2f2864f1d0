"""What a vessel was called, which type it had and which flag it flew, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.analytics import DEFAULT_END, DEFAULT_START, in_range, top_groups
from quayside.operators.carry import carry_last
from quayside.operators.warehouse import event_id
from quayside.schemas import ddl

ATTRIBUTES = ("vessel_name", "vessel_type", "flag")
#: Texts that stand for a missing value.
UNKNOWN = ("UNK", "Unknown")

HISTORY_SCHEMA = ddl("""
period_key BIGINT, imo_number BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, vessel_name STRING,
vessel_type STRING, flag STRING, calls BIGINT, vessel_group INT
""")
EVENT_PERIODS_SCHEMA = ddl("event_id STRING, period_key BIGINT, vessel_group INT")
#: Stored periods are replaced by whole groups of vessels.
VESSEL_GROUPS = 64


def vessel_group() -> F.Column:
    return F.pmod(F.xxhash64("imo_number"), F.lit(VESSEL_GROUPS)).cast("int")


def period_key() -> F.Column:
    """A period's key follows from its vessel and start, so it stays when other periods change."""
    return C.hash_key(F.concat_ws("|", "imo_number", F.unix_micros("valid_from")))


def _with_periods(calls: DataFrame) -> DataFrame:
    """One row per vessel and event time: its calls, known attributes and the start of its period."""
    known = {a: F.when(~F.col(a).isin(*UNKNOWN) & (C.strip_space(a) != ""), F.col(a)) for a in ATTRIBUTES}
    calls = calls.select("imo_number", C.event_time().alias("at"), *(c.alias(a) for a, c in known.items()))
    calls = calls.where("imo_number != 0 AND at IS NOT NULL")
    moments = calls.groupBy("imo_number", "at").agg(F.count("*").alias("calls"), *(F.min(a).alias(a) for a in ATTRIBUTES))
    first = moments.groupBy(F.col("imo_number").alias("_vessel")).agg(
        *(F.min_by(a, F.when(F.col(a).isNotNull(), F.col("at"))).alias(f"first_{a}") for a in ATTRIBUTES))
    held = carry_last(moments, "imo_number", "at", {f"last_{a}": a for a in ATTRIBUTES})
    held = held.join(first, F.col("imo_number") == F.col("_vessel")).select(
        "imo_number", "at", "calls", F.struct(*(F.coalesce(f"last_{a}", f"first_{a}").alias(a) for a in ATTRIBUTES)).alias("held"))
    held = carry_last(held, "imo_number", "at", {"previous": "held"}, before=True)
    held = held.withColumn("start", F.when(~F.col("held").eqNullSafe(F.col("previous")), F.col("at")))
    return carry_last(held, "imo_number", "at", {"valid_from": "start"})


def vessel_periods(calls: DataFrame) -> DataFrame:
    """One row per vessel and unbroken period with the same name, type and flag.

    At each event time the smallest known text counts; an unknown one is taken from the last known
    before, else from the first one after. `valid_to` is the start of the next period.
    """
    return _periods(_with_periods(calls))


def _periods(moments: DataFrame) -> DataFrame:
    periods = moments.groupBy("imo_number", "valid_from").agg(F.first("held").alias("held"), F.sum("calls").alias("calls"))
    periods = carry_last(periods.withColumn("start", F.col("valid_from")), "imo_number", "valid_from", {"valid_to": "start"}, before=True, backward=True)
    return periods.select(period_key().alias("period_key"), "imo_number", "valid_from", "valid_to", "held.*", "calls", vessel_group().alias("vessel_group"))


def history_of(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The periods of the calls' vessels, and the period that each call's event falls in."""
    moments = _with_periods(calls).checkpoint()
    events = calls.select("imo_number", C.event_time().alias("at"), event_id().alias("event_id"))
    events = events.join(moments.select("imo_number", "at", "valid_from"), ["imo_number", "at"])
    return _periods(moments), events.select("event_id", period_key().alias("period_key"), vessel_group().alias("vessel_group"))


def top_vessels(facts: DataFrame, events: DataFrame, history: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    """The vessels with the most events of a range, under the name, type and flag they had at each.

    `events` and `history` are the stored periods of events and of vessels. A vessel that was renamed
    within the range counts under both names.
    """
    known = in_range(facts, start, end).select("event_id", "cargo_volume").join(events, "event_id").join(history, "period_key")
    sums = known.groupBy(F.col("vessel_name").alias("vessel"), F.col("vessel_type").alias("type"), "flag").agg(
        F.count("*").alias("visits"), F.sum("cargo_volume").alias("total_cargo"))
    return top_groups(sums, "visits", ["vessel", "type", "flag"], k)
