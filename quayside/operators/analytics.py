"""Dashboard questions over the star schema: traffic, performance, seasons and weather.

Each question is a function of a `Star` and a date range returning a small DataFrame. The range
is compared with the integer `date_key`, which is the partition column of the stored fact, so a
range prunes whole partitions at the scan. Dimensions are day-, terminal- or fleet-grained; the
day- and terminal-grained ones join by broadcast behind a row bound, the vessel one is left to
Spark's size-based choice (AQE switches to a broadcast at run time when it is small).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import columns as C
from quayside.operators.joins import star_join
from quayside.operators.warehouse import MAX_CALENDAR_DAYS, MAX_TERMINALS

# The dashboards' default range.
DEFAULT_START = "2025-11-01"
DEFAULT_END = "2026-02-01"
# Traffic-light thresholds in minutes: for the daily delay panel and for the weather panel.
DAILY_DELAY_BANDS = (30, 60)
WEATHER_DELAY_BANDS = (40, 60)


@dataclass
class Star:
    dim_date: DataFrame
    dim_vessel: DataFrame
    dim_terminal: DataFrame
    dim_weather: DataFrame
    fact: DataFrame
    # Whether the dimensions are stored tables that are cheap to size before a broadcast.
    stored: bool = True

    def bound(self, rows: int) -> int | None:
        return rows if self.stored else None


def _day(value: object) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def day_key(value: object) -> int:
    d = _day(value)
    return d.year * 10000 + d.month * 100 + d.day


def year_ending(as_of: object) -> tuple[str, str]:
    """The seasonal boards' default range: the year that ends on the day of `as_of`."""
    end = _day(as_of)
    try:
        start = end.replace(year=end.year - 1)
    except ValueError:
        start = end.replace(year=end.year - 1, day=28)
    return start.isoformat(), end.isoformat()


def in_range(fact: DataFrame, start: object = DEFAULT_START, end: object = DEFAULT_END) -> DataFrame:
    """Facts whose day lies from start to end inclusive; a null date_key never does."""
    return fact.where(F.col("date_key").between(day_key(start), day_key(end)))


def _time(k: Column | str = "date_key") -> Column:
    return C.key_to_date(k).alias("time")


# Traffic board


def total_events(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return in_range(star.fact, start, end).agg(F.count(F.lit(1)).alias("total_events"))


def daily_arrivals_departures(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = F.col("traffic_type")
    return (
        in_range(star.fact, start, end).groupBy("date_key")
        .agg(F.count_if(t == "arrival").alias("arrivals"), F.count_if(t == "departure").alias("departures"))
        .select(_time(), "arrivals", "departures").orderBy("time")
    )


def daily_cargo_volume(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return (
        in_range(star.fact, start, end).groupBy("date_key")
        .agg(F.sum("cargo_volume").cast("bigint").alias("total_cargo_volume"))
        .select(_time(), "total_cargo_volume").orderBy("time")
    )


def vessel_type_distribution(star: Star) -> DataFrame:
    """Facts per vessel type over all time (no range), inner join on the vessel key."""
    joined = star_join(star.fact.select("vessel_key"), star.dim_vessel.select("vessel_key", "vessel_type"),
                       "vessel_key")
    return joined.groupBy("vessel_type").agg(F.count(F.lit(1)).alias("count"))


def daily_average_delay(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return (
        in_range(star.fact, start, end).where(F.col("delay_minutes").isNotNull())
        .groupBy("date_key").agg(F.avg("delay_minutes").alias("average_delay"))
        .select(_time(), "average_delay").orderBy("time")
    )


# Performance board


def top_groups(df: DataFrame, measure: str, keys: list[str], k: int = 10) -> DataFrame:
    """The k largest groups; ties by the group columns ascending, nulls last."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(c) for c in keys]).limit(k)


def top_terminals(star: Star, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    joined = star_join(in_range(star.fact, start, end), star.dim_terminal, "terminal_key",
                       star.bound(MAX_TERMINALS))
    grouped = joined.groupBy(F.col("terminal_name").alias("terminal"), "operator").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("cargo_volume").cast("bigint").alias("total_cargo"),
        F.avg("operation_duration_hours").alias("avg_operation_duration"),
        F.avg("delay_minutes").alias("avg_delay_min"),
    )
    return top_groups(grouped, "total_events", ["terminal", "operator"], k)


def top_vessels(star: Star, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    joined = star_join(in_range(star.fact, start, end),
                       star.dim_vessel.select("vessel_key", "vessel_name", "vessel_type", "flag"),
                       "vessel_key")
    grouped = joined.groupBy(
        F.col("vessel_name").alias("vessel"), F.col("vessel_type").alias("type"), "flag"
    ).agg(F.count(F.lit(1)).alias("visits"), F.sum("cargo_volume").cast("bigint").alias("total_cargo"))
    return top_groups(grouped, "visits", ["vessel", "type", "flag"], k)


def top_flags(star: Star, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    joined = star_join(in_range(star.fact, start, end).select("vessel_key"),
                       star.dim_vessel.select("vessel_key", "flag"), "vessel_key")
    grouped = joined.groupBy("flag").agg(F.count(F.lit(1)).alias("count"))
    return top_groups(grouped, "count", ["flag"], k)


def duration_by_terminal(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    facts = in_range(star.fact, start, end).where(F.col("operation_duration_hours").isNotNull())
    joined = star_join(facts, star.dim_terminal, "terminal_key", star.bound(MAX_TERMINALS))
    return (
        joined.groupBy(F.col("terminal_name").alias("terminal"))
        .agg(F.avg("operation_duration_hours").alias("avg_duration"))
        .orderBy(F.desc("avg_duration"), F.asc_nulls_last("terminal"))
    )


# Seasonal board


def _with_calendar(star: Star, start, end) -> DataFrame:
    return star_join(in_range(star.fact, start, end), star.dim_date, "date_key",
                     star.bound(MAX_CALENDAR_DAYS))


def daily_events_by_season(star: Star, start, end) -> DataFrame:
    return (
        _with_calendar(star, start, end).groupBy("full_date", "season")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(F.col("full_date").alias("time"), "season", "value").orderBy("time")
    )


def _season_count(star: Star, start, end, season: str, name: str) -> DataFrame:
    return (
        _with_calendar(star, start, end).where(F.col("season") == season)
        .agg(F.count(F.lit(1)).alias(name))
    )


def wet_season_events(star: Star, start, end) -> DataFrame:
    return _season_count(star, start, end, C.WET_SEASON, "hivernage_events")


def dry_season_events(star: Star, start, end) -> DataFrame:
    return _season_count(star, start, end, C.DRY_SEASON, "saison_seche_events")


def season_distribution(star: Star, start, end) -> DataFrame:
    return _with_calendar(star, start, end).groupBy("season").agg(F.count(F.lit(1)).alias("count"))


def cargo_by_season(star: Star, start, end) -> DataFrame:
    return (
        _with_calendar(star, start, end).groupBy("season")
        .agg(F.sum("cargo_volume").cast("bigint").alias("total_cargo")).orderBy("season")
    )


def monthly_breakdown(star: Star, start, end) -> DataFrame:
    return (
        _with_calendar(star, start, end).groupBy("month", "month_name", "season")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.avg("delay_minutes").alias("avg_delay_min"),
            F.sum("cargo_volume").cast("bigint").alias("total_cargo"),
        )
        .orderBy("month")
        .select(F.col("month_name").alias("month"), "season", "total_events", "avg_delay_min", "total_cargo")
    )


# Weather board


def _with_weather(star: Star, start, end, delayed_only: bool) -> DataFrame:
    facts = in_range(star.fact, start, end)
    if delayed_only:
        facts = facts.where(F.col("delay_minutes").isNotNull())
    return star_join(facts, star.dim_weather, "weather_key", star.bound(MAX_CALENDAR_DAYS))


def delay_by_weather(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return (
        _with_weather(star, start, end, True).groupBy(F.col("condition").alias("weather_condition"))
        .agg(F.avg("delay_minutes").alias("average_delay"), F.count(F.lit(1)).alias("total_events"))
        .orderBy(F.desc("average_delay"), F.asc_nulls_last("weather_condition"))
    )


def delay_by_temperature(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return (
        _with_weather(star, start, end, True).groupBy("avg_temp_celsius")
        .agg(F.avg("delay_minutes").alias("delay"))
        .select(C.number_label("avg_temp_celsius").alias("temperature"), "delay")
        .orderBy(F.asc_nulls_last("temperature"))
    )


def daily_delay_by_season(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    facts = in_range(star.fact, start, end).where(F.col("delay_minutes").isNotNull())
    return (
        star_join(facts, star.dim_date, "date_key", star.bound(MAX_CALENDAR_DAYS))
        .groupBy("full_date", "season").agg(F.avg("delay_minutes").alias("value"))
        .select(F.col("full_date").alias("time"), "season", "value").orderBy("time")
    )


def weather_summary(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return (
        _with_weather(star, start, end, False).groupBy("condition")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("avg_temp_celsius").alias("avg_temp"),
            F.avg("humidity_percent").alias("avg_humidity"),
            F.avg("delay_minutes").alias("avg_delay_min"),
            F.sum("cargo_volume").cast("bigint").alias("total_cargo"),
        )
        .orderBy(F.desc("events"), F.asc_nulls_last("condition"))
    )


def delay_temperature_correlation(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Pearson correlation of a fact's delay with its day's mean temperature, over all pairs.

    `corr` merges partial moments, so this is one pass with a map-side combine; it is null
    when fewer than two pairs exist or either variance is zero.
    """
    pairs = _with_weather(star, start, end, True).where(F.col("avg_temp_celsius").isNotNull())
    x = F.col("delay_minutes").cast("double")
    y = F.col("avg_temp_celsius")
    n = F.count(F.lit(1))
    return pairs.agg(
        n.alias("n"),
        F.when(n >= 2, F.corr(x, y)).alias("correlation"),
    ).select("n", F.when(F.isnan("correlation"), None).otherwise(F.col("correlation")).alias("correlation"))


# Panel calculations on top of the questions


def series_summary(series: DataFrame, value: str, by: list[str] | None = None,
                   with_min: bool = True) -> DataFrame:
    """Unweighted mean, max (and min) of a series' points, per group or overall."""
    aggs = [F.avg(value).alias("mean"), F.max(value).alias("max")]
    if with_min:
        aggs.append(F.min(value).alias("min"))
    return series.groupBy(*(by or [])).agg(*aggs)


def daily_delay_summary(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    s = series_summary(daily_average_delay(star, start, end), "average_delay", with_min=False)
    return s.select(F.col("mean").alias("mean_delay"), F.col("max").alias("max_delay"))


def daily_events_summary(star: Star, start, end) -> DataFrame:
    s = series_summary(daily_events_by_season(star, start, end), "value", ["season"])
    return s.select("season", F.col("mean").alias("mean_value"),
                    F.col("max").alias("max_value"), F.col("min").alias("min_value"))


def daily_delay_season_summary(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    s = series_summary(daily_delay_by_season(star, start, end), "value", ["season"])
    return s.select("season", F.col("mean").alias("mean_value"),
                    F.col("max").alias("max_value"), F.col("min").alias("min_value"))


def last_not_null(series: DataFrame, order: str, value: str) -> DataFrame:
    """The latest point whose value is not null, as one row (both null when there is none)."""
    kept = series.where(F.col(value).isNotNull())
    best = F.max_by(F.struct(F.col(order), F.col(value)), F.col(order)).alias("p")
    return kept.agg(best).select(F.col("p." + order).alias(order), F.col("p." + value).alias(value))


def latest_daily_events(star: Star, start, end) -> DataFrame:
    return last_not_null(daily_events_by_season(star, start, end), "time", "value")


def pivot_seasons(series: DataFrame) -> DataFrame:
    """One column per season from (time, season, value) points, ordered by time."""
    wide = series.groupBy("time").pivot("season", [C.WET_SEASON, C.DRY_SEASON]).agg(F.first("value"))
    return wide.select(
        "time", F.col(C.WET_SEASON).alias("hivernage"), F.col(C.DRY_SEASON).alias("saison_seche")
    ).orderBy("time")


def season_pivot_events(star: Star, start, end) -> DataFrame:
    return pivot_seasons(daily_events_by_season(star, start, end))


def season_pivot_delay(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return pivot_seasons(daily_delay_by_season(star, start, end))


def share_of_total(df: DataFrame, value: str = "count") -> DataFrame:
    """Adds share_percent = 100 * value / total over the (already aggregated, small) rows."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn("share_percent", F.try_divide(F.col(value) * F.lit(100.0), total))


def vessel_type_share(star: Star) -> DataFrame:
    return share_of_total(vessel_type_distribution(star))


def top_flag_share(star: Star, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return share_of_total(top_flags(star, start, end))


def season_share(star: Star, start, end) -> DataFrame:
    return share_of_total(season_distribution(star, start, end))


def band(value: Column | str, warn: float, alert: float) -> Column:
    """Traffic-light band: red at or above alert, yellow at or above warn, else green."""
    v = C.col(value)
    return (F.when(v.isNull(), F.lit(None).cast("string")).when(v >= alert, F.lit("red"))
            .when(v >= warn, F.lit("yellow")).otherwise(F.lit("green")))


def delay_bands_daily(star: Star, start=DEFAULT_START, end=DEFAULT_END,
                      warn: float = DAILY_DELAY_BANDS[0], alert: float = DAILY_DELAY_BANDS[1]) -> DataFrame:
    return daily_average_delay(star, start, end).withColumn("band", band("average_delay", warn, alert))


def weather_delay_bands(star: Star, start=DEFAULT_START, end=DEFAULT_END,
                        warn: float = WEATHER_DELAY_BANDS[0], alert: float = WEATHER_DELAY_BANDS[1]) -> DataFrame:
    return delay_by_weather(star, start, end).withColumn("band", band("average_delay", warn, alert))


# Berth planning


def vessel_turnaround(calls: DataFrame) -> DataFrame:
    """Hours from arrival to departure per vessel type and terminal, over calls holding both.

    Calls whose departure precedes their arrival are left out as inconsistent. Grouping keys are
    exact text; the group statistics merge partial results, so a busy terminal never gathers
    its calls in one task.
    """
    stays = calls.where(F.col("arrival_time").isNotNull() & F.col("departure_time").isNotNull()
                        & (F.col("departure_time") >= F.col("arrival_time")))
    hours = (F.unix_micros("departure_time") - F.unix_micros("arrival_time")) / F.lit(3_600_000_000.0)
    return (
        stays.groupBy("vessel_type", "terminal")
        .agg(F.count(F.lit(1)).alias("calls"), F.avg(hours).alias("avg_hours"),
             F.min(hours).alias("min_hours"), F.max(hours).alias("max_hours"))
        .orderBy(F.asc_nulls_last("vessel_type"), F.asc_nulls_last("terminal"))
    )


def terminal_daily_load(star: Star, start=DEFAULT_START, end=DEFAULT_END, days: int = 7) -> DataFrame:
    """Events and cargo per terminal and day, with the mean daily events of the last `days` days.

    The rolling mean divides by the window's calendar length, so days without events count as
    zero. Facts are reduced to one row per terminal and day before the window, so the window
    partition of even the busiest terminal holds one row per day.
    """
    joined = star_join(in_range(star.fact, start, end), star.dim_terminal.select("terminal_key", "terminal_name"),
                       "terminal_key", star.bound(MAX_TERMINALS))
    daily = joined.groupBy(F.col("terminal_name").alias("terminal"), "date_key").agg(
        F.count(F.lit(1)).alias("events"), F.sum("cargo_volume").cast("bigint").alias("total_cargo"))
    with_day = daily.select("terminal", _time(), "events", "total_cargo")
    w = Window.partitionBy("terminal").orderBy(F.unix_date("time")).rangeBetween(-(days - 1), 0)
    return with_day.withColumn("rolling_events", F.sum("events").over(w) / F.lit(float(days))) \
        .orderBy("terminal", "time")
