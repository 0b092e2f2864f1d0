"""Data-quality reports: warehouse constraint violations and conflicting attributes.

The warehouse is plain Parquet, so the keys, uniqueness, references and text limits a database
would enforce are checked here and reported as counts per rule; every rule is listed, with zero
when it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.analytics import Star
from quayside.schemas import CLEAN_PORT_COLUMNS, PORT_KEY

# Text-length limits of the star's columns, in characters.
MAX_LENGTHS = [
    ("dim_date", "day_name", 20),
    ("dim_date", "month_name", 20),
    ("dim_date", "season", 20),
    ("dim_vessel", "vessel_name", 255),
    ("dim_terminal", "terminal_name", 255),
    ("dim_vessel", "vessel_type", 100),
    ("dim_vessel", "flag", 100),
    ("dim_terminal", "port_zone", 100),
    ("dim_terminal", "operator", 100),
    ("dim_weather", "condition", 100),
    ("fact_port_events", "traffic_type", 50),
    ("fact_port_events", "status", 50),
]
PRIMARY_KEYS = [("dim_date", "date_key"), ("dim_vessel", "vessel_key"),
                ("dim_terminal", "terminal_key"), ("dim_weather", "weather_key")]
UNIQUE_KEYS = [("dim_vessel", "imo_number"), ("dim_terminal", "terminal_name"), ("dim_weather", "date")]
NOT_NULL = [("dim_date", "full_date")]
FOREIGN_KEYS = [("date_key", "dim_date"), ("vessel_key", "dim_vessel"),
                ("terminal_key", "dim_terminal"), ("weather_key", "dim_weather")]


def _tables(star: Star) -> dict[str, DataFrame]:
    return {"dim_date": star.dim_date, "dim_vessel": star.dim_vessel, "dim_terminal": star.dim_terminal,
            "dim_weather": star.dim_weather, "fact_port_events": star.fact}


def _counts(df: DataFrame, rules: list[tuple[str, str, str, Column]]) -> DataFrame:
    """One row per (table, rule, column, violations), all counted in one pass over `df`."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations"))
            for table, rule, column, violations in rules]
    return df.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def _repeated(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """Rows whose value occurs twice or more; in a primary key rows without a value count too."""
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col(column).isNull()
    bad = (F.col("n") > 1) | missing if rule == "primary_key" else (F.col("n") > 1) & ~missing
    return _counts(per_value, [(table, rule, column, F.sum(F.when(bad, F.col("n"))))])


def check_constraints(star: Star) -> DataFrame:
    """One row per rule with the number of offending rows; the fact is read once."""
    tables = _tables(star)
    parts = [_repeated(tables[table], table, rule, column)
             for rule, keys in (("primary_key", PRIMARY_KEYS), ("unique", UNIQUE_KEYS)) for table, column in keys]
    for table, df in tables.items():
        rules = [(t, "not_null", c, F.count_if(F.col(c).isNull())) for t, c in NOT_NULL if t == table]
        rules += [(t, "max_length", c, F.count_if(F.char_length(c) > limit)) for t, c, limit in MAX_LENGTHS if t == table]
        if table == "fact_port_events":
            for column, dim in FOREIGN_KEYS:
                known = tables[dim].select(F.col(column).alias(f"known_{column}")).distinct()
                df = df.join(known, df[column] == known[f"known_{column}"], "left")
                orphan = F.col(column).isNotNull() & F.col(f"known_{column}").isNull()
                rules.append((table, "foreign_key", column, F.count_if(orphan)))
        parts.append(_counts(df, rules))
    return reduce(DataFrame.unionByName, parts)


def vessel_name_conflicts(calls: DataFrame) -> DataFrame:
    """IMO numbers seen under two or more exact names, with the sorted names and call count."""
    named = calls.where(F.col("imo_number").isNotNull() & F.col("vessel_name").isNotNull())
    per_name = named.groupBy("imo_number", "vessel_name").agg(F.count(F.lit(1)).alias("n"))
    per_imo = per_name.groupBy("imo_number").agg(
        F.sort_array(F.collect_list("vessel_name")).alias("names"), F.sum("n").cast("bigint").alias("calls"))
    return per_imo.where(F.size("names") >= 2)


def terminal_zone_conflicts(calls: DataFrame) -> DataFrame:
    """Terminals seen in two or more zones, with the sorted zones and the number of calls."""
    placed = calls.where(F.col("terminal").isNotNull() & F.col("port_zone").isNotNull())
    per_zone = placed.groupBy("terminal", "port_zone").agg(F.count(F.lit(1)).alias("n"))
    per_terminal = per_zone.groupBy("terminal").agg(
        F.sort_array(F.collect_list("port_zone")).alias("zones"), F.sum("n").cast("bigint").alias("calls"))
    return per_terminal.where(F.size("zones") >= 2)


def unusual_days(calls: DataFrame, factor: float = 3, weeks: int = 8) -> DataFrame:
    """Per terminal and day its events, and whether they are far from those of like weekdays.

    A day is held against the same weekday up to `weeks` weeks before and after it. `expected` is their
    median and the spread the median distance from it, at least 1 and at least the root of `expected`,
    so small counts don't stand out by chance. Days without events count; they may mean a failed feed.
    """
    events = calls.select("terminal", C.event_date().alias("day")).where("terminal IS NOT NULL AND day IS NOT NULL")
    events = events.groupBy("terminal", "day").agg(F.count("*").alias("events"))
    days = events.groupBy("terminal").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        "terminal", F.explode(F.sequence("lo", "hi")).alias("day"))
    days = days.join(events, ["terminal", "day"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    weekday = Window.partitionBy("terminal", F.dayofweek("day")).orderBy("day")
    others = F.concat(*(F.collect_list("events").over(weekday.rowsBetween(*span)) for span in ((-weeks, -1), (1, weeks))))

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (F.get(ordered, F.floor((F.size(ordered) - 1) / 2).cast("int")) + F.get(ordered, F.floor(F.size(ordered) / 2).cast("int"))) / 2

    days = days.withColumn("others", others).withColumn("expected", median(F.col("others")))
    spread = F.greatest(median(F.transform("others", lambda n: F.abs(n - F.col("expected")))), F.lit(1.0), F.sqrt("expected"))
    days = days.withColumn("deviation", (F.col("events") - F.col("expected")) / spread)
    return days.select("terminal", "day", "events", "expected", "deviation", F.coalesce(F.abs("deviation") > factor, F.lit(False)).alias("unusual"))


def store_differences(rows: DataFrame) -> DataFrame:
    """The calls on which two stores disagree: `rows` are typed calls with their `store`, 'sql' or 'docs'.

    `found_in` tells which store has the call; if both do, `differing` lists the columns whose distinct
    values differ. How often a row landed doesn't matter.
    """
    compared = sorted(set(CLEAN_PORT_COLUMNS) - {*PORT_KEY, "ingestion_timestamp", "date"})
    values = lambda store, name: F.array_sort(F.collect_set(F.when(F.col("store") == store, F.struct(name))))
    calls = rows.groupBy(*PORT_KEY).agg(
        F.collect_set("store").alias("stores"),
        F.array_compact(F.array(*(F.when(values("sql", c) != values("docs", c), F.lit(c)) for c in compared))).alias("differing"))
    both = F.size("stores") == 2
    return calls.where(~both | (F.size("differing") > 0)).select(
        *PORT_KEY, F.when(both, F.lit("both")).otherwise(F.get("stores", 0)).alias("found_in"),
        F.when(both, F.col("differing")).otherwise(F.array().cast("array<string>")).alias("differing"))
