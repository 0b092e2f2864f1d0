"""Vessels in harbour over time: port visits, measured arrival delays and terminal occupancy.

One vessel or terminal may hold a large share of all calls, so no step gathers a whole one in a
task: time is cut into days (or search windows), each piece is worked on its own, and only one
value per piece is carried on to the next. Times are handled as whole microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import columns as C

HOUR = 3_600_000_000
DAY = 24 * HOUR

ANNOUNCED = ("Scheduled Arrival", "Expected")
ARRIVED = ("Arrived", "Anchored", "Berthed", "Unloading", "Departed")


def _piece(time: str, size: int) -> Column:
    """Start of the piece of time, `size` long, that a moment falls in."""
    return F.col(time) - F.pmod(F.col(time), F.lit(size))


def _has_imo() -> Column:
    return F.col("imo_number").isNotNull() & (F.col("imo_number") != 0)


def chain_spans(spans: DataFrame, keys: list[str], gap: int = 0) -> DataFrame:
    """Adds `first`, the start of the chain of spans (`start` to `end`) that each row belongs to.

    Spans of equal `keys` (never null) are in one chain if they overlap, lie at most `gap`
    microseconds apart, or are linked through others.
    """
    day_keys = [*keys, "day"]
    in_day = Window.partitionBy(*day_keys).orderBy("start", "end")
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def carry(rows: DataFrame, value: str, name: str) -> DataFrame:
        """Each row with the greatest `value` of all earlier days of its key."""
        daily = rows.groupBy(*day_keys).agg(F.max(value).alias(name))
        return rows.join(daily.withColumn(name, F.max(name).over(earlier_days)), day_keys)

    rows = carry(spans.withColumn("day", _piece("start", DAY)), "end", "reached")
    reached = F.greatest(F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.col("reached"))
    rows = rows.withColumn("reached", reached).withColumn(
        "opened", F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached") + gap), F.col("start")))
    opened = F.max("opened").over(in_day)  # equal spans count too, as only one of them opened the chain
    return carry(rows, "opened", "first").withColumn("first", F.greatest(opened, F.col("first"))).drop(
        "day", "reached", "opened")


def visit_spans(calls: DataFrame, gap_hours: float = 24) -> DataFrame:
    """The times that calls cover, with `first`, the start of the visit they belong to.

    A call covers the time from arrival to departure, or one instant if it has a single time or
    departs before it arrives. Calls at most `gap_hours` apart belong to one visit. Calls without
    any time or without an IMO number are left out; equal ones are counted in `calls`.
    """
    start = F.unix_micros(C.event_time())
    spans = calls.where(_has_imo() & C.event_time().isNotNull()).select(
        "imo_number", "terminal", start.alias("start"),
        F.greatest(start, F.unix_micros("departure_time")).alias("end"))
    spans = spans.groupBy("imo_number", "start", "end", "terminal").agg(F.count("*").alias("calls"))
    return chain_spans(spans, ["imo_number"], round(gap_hours * HOUR))


def port_visits(calls: DataFrame, gap_hours: float = 24) -> DataFrame:
    """One row per visit of a vessel, however often its calls report it."""
    visits = visit_spans(calls, gap_hours).groupBy("imo_number", "first").agg(
        F.max("end").alias("end"), F.sum("calls").alias("calls"), F.collect_set("terminal").alias("terminals"))
    return visits.select("imo_number", F.timestamp_micros("first").alias("visit_start"),
                         F.timestamp_micros("end").alias("visit_end"), "calls",
                         F.array_sort("terminals").alias("terminals"))


def arrival_delays(calls: DataFrame, window_hours: float = 72) -> DataFrame:
    """Each announced arrival with the vessel's nearest actual one, at most `window_hours` away.

    Of two equally near arrivals the earlier counts. Announcements without one keep nulls. The
    nearest arrival lies in the announcement's own piece of time or is the last of the piece
    before or the first of the piece after, so those two are lent to the neighbours.
    """
    limit = round(window_hours * HOUR)
    size = max(limit, 1)
    known = calls.where(_has_imo() & F.col("arrival_time").isNotNull()).select(
        "imo_number", "status", F.unix_micros("arrival_time").alias("time"))

    def times(statuses: tuple[str, ...]) -> DataFrame:
        chosen = known.where(F.col("status").isin(*statuses)).select("imo_number", "time").distinct()
        return chosen.select("imo_number", _piece("time", size).alias("piece"), "time")

    actual = times(ARRIVED)
    lent = actual.groupBy("imo_number", "piece").agg(F.min("time").alias("lo"), F.max("time").alias("hi")).select(
        "imo_number", F.inline(F.array(
            F.struct((F.col("piece") + size).alias("piece"), F.col("hi").alias("time")),
            F.struct((F.col("piece") - size).alias("piece"), F.col("lo").alias("time")))))
    events = times(ANNOUNCED).withColumn("actual", F.lit(None).cast("bigint")).unionByName(
        actual.unionByName(lent).withColumn("actual", F.col("time")))
    piece = Window.partitionBy("imo_number", "piece")
    found = events.select(
        "imo_number", "time", "actual",
        F.max("actual").over(piece.orderBy("time")).alias("before"),
        F.min("actual").over(piece.orderBy(F.desc("time"))).alias("after")).where("actual IS NULL")
    is_before = F.col("after").isNull() | (F.col("time") - F.col("before") <= F.col("after") - F.col("time"))
    nearest = F.when(is_before, F.col("before")).otherwise(F.col("after"))
    found = found.select("imo_number", "time", F.when(F.abs(nearest - F.col("time")) <= limit, nearest).alias("nearest"))
    return found.select("imo_number", F.timestamp_micros("time").alias("announced_time"),
                        F.timestamp_micros("nearest").alias("actual_time"),
                        ((F.col("nearest") - F.col("time")) / 60_000_000).alias("delay_minutes"))


def terminal_occupancy(calls: DataFrame) -> DataFrame:
    """Per terminal and UTC day: the most vessels alongside at once, and the hours vessels lay there.

    A vessel lies there from its arrival up to, not including, its departure, and counts once
    however many calls report it. Vessels are told apart by IMO number, else by vessel id; a call
    with neither is a vessel of its own.
    """
    vessel = (F.when(_has_imo(), F.concat(F.lit("imo "), F.col("imo_number").cast("string")))
              .when(F.col("vessel_id").isNotNull(), F.concat(F.lit("id "), F.col("vessel_id")))
              .otherwise(F.concat(F.lit("call "), C.text_fields_key(["arrival_time", "departure_time", "status"]))))
    spans = calls.where(F.col("terminal").isNotNull() & (F.col("departure_time") > F.col("arrival_time"))).select(
        "terminal", vessel.alias("vessel"), F.unix_micros("arrival_time").alias("start"),
        F.unix_micros("departure_time").alias("end")).distinct()
    stays = chain_spans(spans, ["terminal", "vessel"]).groupBy("terminal", "vessel", "first").agg(F.max("end").alias("end"))
    days = F.sequence(_piece("first", DAY), F.col("end") - 1, F.lit(DAY))
    parts = stays.select("terminal", "first", "end", F.explode(days).alias("day")).select(
        "terminal", "day", F.greatest("first", "day").alias("start"), F.least("end", F.col("day") + DAY).alias("end"))
    changes = parts.select("terminal", "day", F.inline(F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("vessels")),
        F.struct(F.col("end").alias("time"), F.lit(-1).alias("vessels")))))
    changes = changes.groupBy("terminal", "day", "time").agg(F.sum("vessels").alias("change"))
    in_day = Window.partitionBy("terminal", "day").orderBy("time")
    # The time vessels lay there is the sum of their ends less the sum of their starts.
    level = changes.withColumn("vessels", F.sum("change").over(in_day))
    return level.groupBy("terminal", "day").agg(
        F.max("vessels").alias("peak_vessels"),
        (F.sum(F.col("change") * (F.col("day") - F.col("time"))) / HOUR).alias("vessel_hours"),
    ).withColumn("day", F.to_date(F.timestamp_micros("day")))
