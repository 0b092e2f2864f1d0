"""The routes that vessels usually take from terminal to terminal during a visit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.carry import carry_last
from quayside.operators.visits import visit_spans


def visit_steps(calls: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Rows (imo_number, visit, place, next, terminal): each visit's terminals in turn.

    `place` orders the steps of a visit and `next` is that of the following one. Calls go by their start,
    then by terminal; the same terminal several times in a row is one step.
    """
    spans = visit_spans(calls, gap_hours).where("terminal IS NOT NULL")
    stops = spans.groupBy(F.struct("imo_number", "first").alias("visit"), F.timestamp_micros("start").alias("at")).agg(
        F.array_sort(F.collect_set("terminal")).alias("stops"))
    stops = carry_last(stops.withColumn("last", F.element_at("stops", -1)), "visit", "at", {"previous": "last"}, before=True)
    again = F.get("stops", 0).eqNullSafe(F.col("previous"))
    stops = stops.withColumn("stops", F.when(again, F.slice("stops", 2, F.size("stops"))).otherwise(F.col("stops"))).where(F.size("stops") > 0)
    stops = carry_last(stops.withColumn("own", F.col("at")), "visit", "at", {"later": "own"}, before=True, backward=True)
    steps = stops.select("visit", "at", "later", F.size("stops").alias("n"), F.posexplode("stops").alias("i", "terminal"))
    following = F.when(F.col("i") + 1 < F.col("n"), F.struct("at", (F.col("i") + 1).alias("i"))).when(
        F.col("later").isNotNull(), F.struct(F.col("later").alias("at"), F.lit(0).alias("i")))
    return steps.select("visit.imo_number", "visit", F.struct("at", "i").alias("place"), following.alias("next"), "terminal")


def usual_routes(calls: DataFrame, min_visits: int = 3, gap_hours: float = 24) -> DataFrame:
    """Rows (route, visits, vessels) of every unbroken route that occurs in at least `min_visits` visits.

    Routes grow by one terminal a round. One can only be usual if both routes within it that are a
    terminal shorter are, so a round joins just those where they overlap; rounds end when none is left.
    """
    steps = visit_steps(calls, gap_hours).checkpoint()

    def usual(found: DataFrame) -> DataFrame:
        """The routes (a, b) found in enough visits, each with a number."""
        return found.groupBy("a", "b").agg(F.count_distinct("visit").alias("visits"), F.count_distinct("imo_number").alias("vessels")).where(
            F.col("visits") >= min_visits).withColumn("id", F.monotonically_increasing_id()).checkpoint()

    found = steps.select("imo_number", "visit", "place", "next", F.col("terminal").alias("a"), F.lit(0).alias("b"))
    known = usual(found)
    routes, longer = known.select("id", F.array("a").alias("route"), "visits", "vessels"), []
    while not known.isEmpty():
        held = found.join(known.select("a", "b", "id"), ["a", "b"]).select("imo_number", "visit", "place", "next", "id").checkpoint()
        after = held.select("visit", F.col("place").alias("next"), F.col("id").alias("b"))
        found = held.withColumnRenamed("id", "a").join(after, ["visit", "next"])
        known = usual(found)
        ends = routes.select(F.col("id").alias("b"), F.element_at("route", -1).alias("end"))
        routes = known.join(routes.select(F.col("id").alias("a"), "route"), "a").join(ends, "b").select(
            "id", F.concat("route", F.array("end")).alias("route"), "visits", "vessels").checkpoint()
        longer.append(routes.drop("id"))
    return reduce(DataFrame.unionByName, longer or [routes.drop("id")])
