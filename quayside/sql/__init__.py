"""DuckDB reference SQL for the queries, used to test the Spark jobs independently.

Every statement runs over the landed tables registered as views under their own names
(`port_rows`, `weather_rows`, ...) in a DuckDB session whose time zone is UTC. The cleaning
and the star are restated once below as common table expressions (`STAR_CTES`), and each
query's SQL selects from them. The statements are written from the specification of each job,
not generated from the Spark plans, so a disagreement points at a real difference.
"""

from __future__ import annotations

# Load time and default ranges of the packaged runs.
AS_OF = "2026-03-01 00:00:00"
RANGE = ("2025-11-01", "2026-02-01")
SEASONAL_RANGE = ("2025-03-01", "2026-03-01")


def _ts(c: str) -> str:
    return f"CAST(TRY_CAST({c} AS TIMESTAMPTZ) AS TIMESTAMP)"


def _dbl(c: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END)"


def _lng(c: str) -> str:
    return f"TRY_CAST(trunc({_dbl(c)}) AS BIGINT)"


def _bool(c: str) -> str:
    t = f"lower(trim(CAST({c} AS VARCHAR)))"
    return (f"(CASE WHEN {t} IN ('true','t','yes','y','1') THEN true "
            f"WHEN {t} IN ('false','f','no','n','0') THEN false END)")


def _key(text: str) -> str:
    return f"CAST(('0x' || substr(md5(CAST({text} AS VARCHAR)), 1, 15)) AS BIGINT)"


def _enc(text: str) -> str:
    return f"COALESCE(CAST(length({text}) AS VARCHAR) || ':' || {text}, '-')"


def _mean2(values: str, scale100: str) -> tuple[str, str]:
    """Exact mean to 2 places, halves away from zero, from integer hundredths."""
    s = f"sum({scale100})"
    n = f"count({values})"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) END)", n)


_TEMP_HUNDREDTHS, _ = _mean2("temperature", "CAST(round(temperature * 100) AS BIGINT)")
_HUM_HUNDREDTHS, _ = _mean2("humidity", "CAST(humidity AS BIGINT) * 100")

PORT_ORDER = ["vessel_name", "imo_number", "flag", "vessel_type", "draft_depth", "port_zone", "terminal",
              "quay_number", "pilot_required", "cargo_type", "cargo_volume", "operation_duration",
              "delay_minutes", "weather_condition", "sealine", "sealine_name", "service_code", "service_name",
              "traffic_type", "ingestion_timestamp", "length", "width", "date"]
CLEAN_PORT_COLUMNS = ["vessel_id", "vessel_name", "imo_number", "flag", "vessel_type", "draft_depth",
                      "arrival_time", "departure_time", "port_zone", "terminal", "quay_number", "pilot_required",
                      "status", "cargo_type", "cargo_volume", "operation_duration", "delay_minutes",
                      "weather_condition", "sealine", "sealine_name", "service_code", "service_name",
                      "traffic_type", "ingestion_timestamp", "length", "width", "date"]


def _nl(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


STAR_CTES = f"""
params AS (SELECT TIMESTAMP '{AS_OF}' AS as_of),
port_typed AS (
  SELECT vessel_id, vessel_name, {_lng('imo_number')} AS imo_number, flag, vessel_type,
         {_dbl('draft_depth')} AS draft_depth, {_ts('arrival_time')} AS arrival_time,
         {_ts('departure_time')} AS departure_time, port_zone, terminal, {_lng('quay_number')} AS quay_number,
         {_bool('pilot_required')} AS pilot_required, status, cargo_type, {_lng('cargo_volume')} AS cargo_volume,
         {_lng('operation_duration')} AS operation_duration, {_lng('delay_minutes')} AS delay_minutes,
         weather_condition, sealine, sealine_name, service_code, service_name, traffic_type,
         (SELECT as_of FROM params) AS ingestion_timestamp,
         (CASE WHEN isnan(length) THEN NULL ELSE length END) AS length,
         (CASE WHEN isnan(width) THEN NULL ELSE width END) AS width
  FROM port_rows),
port_dated AS (
  SELECT *, CAST(COALESCE(arrival_time, departure_time, ingestion_timestamp) AS DATE) AS date FROM port_typed),
clean_port AS (
  SELECT {', '.join(CLEAN_PORT_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY vessel_id, arrival_time, departure_time, status
                                 ORDER BY {_nl(PORT_ORDER)}) AS rn
    FROM port_dated) WHERE rn = 1),
weather_typed AS (
  SELECT {_ts('timestamp')} AS timestamp, {_dbl('temperature')} AS temperature,
         TRY_CAST(trunc({_dbl('humidity')}) AS INTEGER) AS humidity, condition, source,
         (SELECT as_of FROM params) AS ingestion_timestamp
  FROM weather_rows),
clean_weather AS (
  SELECT timestamp, temperature, humidity, condition, source, ingestion_timestamp,
         CAST(timestamp AS DATE) AS date FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp
                                 ORDER BY {_nl(['temperature', 'humidity', 'condition', 'source'])}) AS rn
    FROM weather_typed) WHERE rn = 1),
calls AS (
  SELECT *, COALESCE(arrival_time, departure_time) AS event_time,
         CAST(COALESCE(arrival_time, departure_time) AS DATE) AS event_date FROM clean_port),
daily_weather AS (
  SELECT date, {_TEMP_HUNDREDTHS} AS temp100, {_HUM_HUNDREDTHS} AS hum100, max(condition) AS condition,
         count(*) AS readings
  FROM clean_weather WHERE date IS NOT NULL GROUP BY date),
bounds AS (
  SELECT least(DATE '2024-01-01', COALESCE(min(event_date), DATE '2024-01-01')) AS lo,
         greatest(DATE '2026-12-31', COALESCE(max(event_date), DATE '2026-12-31')) AS hi FROM calls),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
         dayofweek(d) IN (0, 6) AS is_weekend,
         CASE WHEN month(d) BETWEEN 6 AND 10 THEN 'Hivernage' ELSE 'Saison Seche' END AS season
  FROM days),
dim_vessel AS (
  SELECT {_key('imo_number')} AS vessel_key, imo_number, vessel_name, vessel_type, flag, length, width,
         CAST(NULL AS INTEGER) AS gross_tonnage FROM (
    SELECT *, row_number() OVER (PARTITION BY imo_number ORDER BY
             {_nl(['event_time', 'vessel_name', 'vessel_type', 'flag', 'length', 'width'])}) AS rn
    FROM calls WHERE imo_number IS NOT NULL) WHERE rn = 1),
dim_terminal AS (
  SELECT {_key('terminal')} AS terminal_key, terminal AS terminal_name, port_zone,
         'Port Autonome de Dakar' AS operator FROM (
    SELECT *, row_number() OVER (PARTITION BY terminal ORDER BY {_nl(['event_time', 'port_zone'])}) AS rn
    FROM calls WHERE terminal IS NOT NULL) WHERE rn = 1),
dim_weather AS (
  SELECT {_key("strftime(date, '%Y-%m-%d')")} AS weather_key, date,
         CAST(temp100 AS DOUBLE) / 100 AS avg_temp_celsius, condition,
         CAST(CASE WHEN hum100 IS NULL THEN NULL
                   WHEN hum100 % 100 > 50 THEN hum100 // 100 + 1
                   WHEN hum100 % 100 < 50 THEN hum100 // 100
                   WHEN (hum100 // 100) % 2 = 0 THEN hum100 // 100
                   ELSE hum100 // 100 + 1 END AS INTEGER) AS humidity_percent,
         CAST(NULL AS DOUBLE) AS wind_speed_kmh
  FROM daily_weather),
fact AS (
  SELECT md5(concat_ws('|', {_enc('c.vessel_id')},
                       {_enc("strftime(c.arrival_time, '%Y-%m-%d %H:%M:%S.%f')")},
                       {_enc("strftime(c.departure_time, '%Y-%m-%d %H:%M:%S.%f')")},
                       {_enc('c.status')})) AS event_id,
         CAST(year(c.event_date) * 10000 + month(c.event_date) * 100 + day(c.event_date) AS INTEGER) AS date_key,
         v.vessel_key, t.terminal_key, w.weather_key,
         c.cargo_volume, CAST(c.delay_minutes AS INTEGER) AS delay_minutes,
         CAST(c.operation_duration AS DOUBLE) AS operation_duration_hours,
         trim(lower(c.traffic_type), ' ') AS traffic_type, c.status,
         (SELECT as_of FROM params) AS created_at
  FROM calls c
  LEFT JOIN dim_vessel v ON c.imo_number = v.imo_number
  LEFT JOIN dim_terminal t ON c.terminal = t.terminal_name
  LEFT JOIN dim_weather w ON c.event_date = w.date),
fr AS (SELECT * FROM fact WHERE date_key BETWEEN {RANGE[0].replace('-', '')} AND {RANGE[1].replace('-', '')}),
fs AS (SELECT * FROM fact
       WHERE date_key BETWEEN {SEASONAL_RANGE[0].replace('-', '')} AND {SEASONAL_RANGE[1].replace('-', '')})
"""


def _with(body: str) -> str:
    return "WITH " + STAR_CTES.strip() + "\n" + body.strip()


def _key_date(k: str = "date_key") -> str:
    return f"make_date(CAST({k} // 10000 AS BIGINT), CAST({k} // 100 % 100 AS BIGINT), CAST({k} % 100 AS BIGINT))"


# One statement per query, each selecting from the common table expressions above.
QUERIES: dict[str, str] = {
    "clean_port_calls": "SELECT * FROM clean_port",
    "clean_weather": "SELECT * FROM clean_weather",
    "call_time_bounds": """
        SELECT min(arrival_time) AS earliest_arrival, max(arrival_time) AS latest_arrival,
               min(departure_time) AS earliest_departure, max(departure_time) AS latest_departure
        FROM clean_port""",
    "shift_call_times": """
        SELECT vessel_id, status, arrival_time AS old_arrival_time, departure_time AS old_departure_time,
               arrival_time - INTERVAL 40 DAY AS arrival_time, departure_time - INTERVAL 40 DAY AS departure_time
        FROM clean_port""",
    "profile_clean_port": f"""
        SELECT * FROM clean_port ORDER BY {_nl(['vessel_id', 'arrival_time', 'departure_time', 'status'])} LIMIT 5""",
    "distinct_traffic_types": "SELECT DISTINCT traffic_type FROM clean_port",
    "recent_port_calls": f"""
        SELECT {', '.join(CLEAN_PORT_COLUMNS)} FROM calls
        WHERE event_time BETWEEN (SELECT as_of FROM params) - INTERVAL 30 DAY AND (SELECT as_of FROM params)""",
    "vessel_name_conflicts": """
        SELECT imo_number, list_sort(list(DISTINCT vessel_name)) AS names, count(*) AS calls
        FROM clean_port WHERE imo_number IS NOT NULL AND vessel_name IS NOT NULL
        GROUP BY imo_number HAVING count(DISTINCT vessel_name) >= 2""",
    "terminal_zone_conflicts": """
        SELECT terminal, list_sort(list(DISTINCT port_zone)) AS zones, count(*) AS calls
        FROM clean_port WHERE terminal IS NOT NULL AND port_zone IS NOT NULL
        GROUP BY terminal HAVING count(DISTINCT port_zone) >= 2""",
    "daily_weather_rollup": """
        SELECT date, CAST(temp100 AS DOUBLE) / 100 AS avg_temp, CAST(hum100 AS DOUBLE) / 100 AS avg_humidity,
               condition, readings FROM daily_weather""",
    "load_dim_date": "SELECT * FROM dim_date",
    "load_dim_vessel": "SELECT * FROM dim_vessel",
    "load_dim_terminal": "SELECT * FROM dim_terminal",
    "load_dim_weather": "SELECT * FROM dim_weather",
    "load_fact_port_events": "SELECT * FROM fact",
    "refresh_warehouse": "SELECT * FROM fact",
    "total_events": "SELECT count(*) AS total_events FROM fr",
    "daily_arrivals_departures": f"""
        SELECT {_key_date()} AS time, count(*) FILTER (WHERE traffic_type = 'arrival') AS arrivals,
               count(*) FILTER (WHERE traffic_type = 'departure') AS departures
        FROM fr GROUP BY date_key ORDER BY time""",
    "daily_cargo_volume": f"""
        SELECT {_key_date()} AS time, CAST(sum(cargo_volume) AS BIGINT) AS total_cargo_volume
        FROM fr GROUP BY date_key ORDER BY time""",
    "vessel_type_distribution": """
        SELECT v.vessel_type, count(*) AS count FROM fact f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
        GROUP BY v.vessel_type""",
    "daily_average_delay": f"""
        SELECT {_key_date()} AS time, avg(delay_minutes) AS average_delay
        FROM fr WHERE delay_minutes IS NOT NULL GROUP BY date_key ORDER BY time""",
    "top_terminals": """
        SELECT t.terminal_name AS terminal, t.operator, count(*) AS total_events,
               CAST(sum(f.cargo_volume) AS BIGINT) AS total_cargo,
               avg(f.operation_duration_hours) AS avg_operation_duration, avg(f.delay_minutes) AS avg_delay_min
        FROM fr f JOIN dim_terminal t ON f.terminal_key = t.terminal_key
        GROUP BY t.terminal_name, t.operator
        ORDER BY total_events DESC, terminal ASC NULLS LAST, operator ASC NULLS LAST LIMIT 10""",
    "top_vessels": """
        SELECT v.vessel_name AS vessel, v.vessel_type AS type, v.flag, count(*) AS visits,
               CAST(sum(f.cargo_volume) AS BIGINT) AS total_cargo
        FROM fr f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
        GROUP BY v.vessel_name, v.vessel_type, v.flag
        ORDER BY visits DESC, vessel ASC NULLS LAST, type ASC NULLS LAST, flag ASC NULLS LAST LIMIT 10""",
    "top_flags": """
        SELECT v.flag, count(*) AS count FROM fr f JOIN dim_vessel v ON f.vessel_key = v.vessel_key
        GROUP BY v.flag ORDER BY count DESC, flag ASC NULLS LAST LIMIT 10""",
    "duration_by_terminal": """
        SELECT t.terminal_name AS terminal, avg(f.operation_duration_hours) AS avg_duration
        FROM fr f JOIN dim_terminal t ON f.terminal_key = t.terminal_key
        WHERE f.operation_duration_hours IS NOT NULL
        GROUP BY t.terminal_name ORDER BY avg_duration DESC, terminal ASC NULLS LAST""",
    "daily_events_by_season": """
        SELECT d.full_date AS time, d.season, count(*) AS value
        FROM fs f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.full_date, d.season ORDER BY time""",
    "wet_season_events": """
        SELECT count(*) AS hivernage_events FROM fs f JOIN dim_date d ON f.date_key = d.date_key
        WHERE d.season = 'Hivernage'""",
    "dry_season_events": """
        SELECT count(*) AS saison_seche_events FROM fs f JOIN dim_date d ON f.date_key = d.date_key
        WHERE d.season = 'Saison Seche'""",
    "season_distribution": """
        SELECT d.season, count(*) AS count FROM fs f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.season""",
    "cargo_by_season": """
        SELECT d.season, CAST(sum(f.cargo_volume) AS BIGINT) AS total_cargo
        FROM fs f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.season ORDER BY d.season""",
    "monthly_breakdown": """
        SELECT d.month_name AS month, d.season, count(*) AS total_events, avg(f.delay_minutes) AS avg_delay_min,
               CAST(sum(f.cargo_volume) AS BIGINT) AS total_cargo
        FROM fs f JOIN dim_date d ON f.date_key = d.date_key
        GROUP BY d.month, d.month_name, d.season ORDER BY d.month""",
    "delay_by_weather": """
        SELECT w.condition AS weather_condition, avg(f.delay_minutes) AS average_delay, count(*) AS total_events
        FROM fr f JOIN dim_weather w ON f.weather_key = w.weather_key
        WHERE f.delay_minutes IS NOT NULL
        GROUP BY w.condition ORDER BY average_delay DESC, weather_condition ASC NULLS LAST""",
    "delay_by_temperature": """
        SELECT CASE WHEN t IS NULL THEN NULL WHEN t = floor(t) THEN CAST(CAST(t AS BIGINT) AS VARCHAR)
                    ELSE CAST(t AS VARCHAR) END AS temperature, delay
        FROM (SELECT w.avg_temp_celsius AS t, avg(f.delay_minutes) AS delay
              FROM fr f JOIN dim_weather w ON f.weather_key = w.weather_key
              WHERE f.delay_minutes IS NOT NULL GROUP BY w.avg_temp_celsius)
        ORDER BY temperature ASC NULLS LAST""",
    "daily_delay_by_season": """
        SELECT d.full_date AS time, d.season, avg(f.delay_minutes) AS value
        FROM fr f JOIN dim_date d ON f.date_key = d.date_key
        WHERE f.delay_minutes IS NOT NULL GROUP BY d.full_date, d.season ORDER BY time""",
    "weather_summary": """
        SELECT w.condition, count(*) AS events, avg(w.avg_temp_celsius) AS avg_temp,
               avg(w.humidity_percent) AS avg_humidity, avg(f.delay_minutes) AS avg_delay_min,
               CAST(sum(f.cargo_volume) AS BIGINT) AS total_cargo
        FROM fr f JOIN dim_weather w ON f.weather_key = w.weather_key
        GROUP BY w.condition ORDER BY events DESC, condition ASC NULLS LAST""",
    "delay_temperature_correlation": """
        SELECT count(*) AS n,
               CASE WHEN count(*) >= 2 AND var_samp(CAST(f.delay_minutes AS DOUBLE)) > 0
                         AND var_samp(w.avg_temp_celsius) > 0
                    THEN corr(CAST(f.delay_minutes AS DOUBLE), w.avg_temp_celsius) END AS correlation
        FROM fr f JOIN dim_weather w ON f.weather_key = w.weather_key
        WHERE f.delay_minutes IS NOT NULL AND w.avg_temp_celsius IS NOT NULL""",
    "vessel_turnaround": """
        SELECT vessel_type, terminal, count(*) AS calls,
               avg((epoch_us(departure_time) - epoch_us(arrival_time)) / 3600000000.0) AS avg_hours,
               min((epoch_us(departure_time) - epoch_us(arrival_time)) / 3600000000.0) AS min_hours,
               max((epoch_us(departure_time) - epoch_us(arrival_time)) / 3600000000.0) AS max_hours
        FROM clean_port
        WHERE arrival_time IS NOT NULL AND departure_time IS NOT NULL AND departure_time >= arrival_time
        GROUP BY vessel_type, terminal ORDER BY vessel_type ASC NULLS LAST, terminal ASC NULLS LAST""",
    "terminal_daily_load": f"""
        SELECT terminal, time, events, total_cargo,
               sum(events) OVER (PARTITION BY terminal ORDER BY time
                                 RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS rolling_events
        FROM (SELECT t.terminal_name AS terminal, {_key_date('f.date_key')} AS time, count(*) AS events,
                     CAST(sum(f.cargo_volume) AS BIGINT) AS total_cargo
              FROM fr f JOIN dim_terminal t ON f.terminal_key = t.terminal_key
              GROUP BY t.terminal_name, f.date_key)
        ORDER BY terminal, time""",
    "weather_day_completeness": """
        SELECT date, sum(n) AS readings, count(*) AS hours_covered, count(*) / 24.0 AS share_of_day
        FROM (SELECT date, hour(timestamp) AS h, count(*) AS n FROM clean_weather
              WHERE date IS NOT NULL GROUP BY date, hour(timestamp))
        GROUP BY date ORDER BY date""",
    "weather_delay_flagship": """
        SELECT w.condition AS weather_condition, avg(f.delay_minutes) AS average_delay, count(*) AS total_events
        FROM fr f JOIN dim_weather w ON f.weather_key = w.weather_key
        WHERE f.delay_minutes IS NOT NULL
        GROUP BY w.condition ORDER BY average_delay DESC, weather_condition ASC NULLS LAST""",
}

# Panel calculations over another query's rows: (base query, outer statement over `base`).
DERIVED: dict[str, tuple[str, str]] = {
    "daily_delay_summary": ("daily_average_delay",
                            "SELECT avg(average_delay) AS mean_delay, max(average_delay) AS max_delay FROM base"),
    "daily_events_summary": ("daily_events_by_season",
                             "SELECT season, avg(value) AS mean_value, max(value) AS max_value, "
                             "min(value) AS min_value FROM base GROUP BY season"),
    "daily_delay_season_summary": ("daily_delay_by_season",
                                   "SELECT season, avg(value) AS mean_value, max(value) AS max_value, "
                                   "min(value) AS min_value FROM base GROUP BY season"),
    "latest_daily_events": ("daily_events_by_season",
                            "SELECT max(time) AS time, arg_max(value, time) AS value FROM base "
                            "WHERE value IS NOT NULL"),
    "season_pivot_events": ("daily_events_by_season",
                            "SELECT time, max(value) FILTER (WHERE season = 'Hivernage') AS hivernage, "
                            "max(value) FILTER (WHERE season = 'Saison Seche') AS saison_seche "
                            "FROM base GROUP BY time ORDER BY time"),
    "season_pivot_delay": ("daily_delay_by_season",
                           "SELECT time, max(value) FILTER (WHERE season = 'Hivernage') AS hivernage, "
                           "max(value) FILTER (WHERE season = 'Saison Seche') AS saison_seche "
                           "FROM base GROUP BY time ORDER BY time"),
    "vessel_type_share": ("vessel_type_distribution",
                          "SELECT vessel_type, count, 100.0 * count / sum(count) OVER () AS share_percent FROM base"),
    "top_flag_share": ("top_flags",
                       "SELECT flag, count, 100.0 * count / sum(count) OVER () AS share_percent FROM base"),
    "season_share": ("season_distribution",
                     "SELECT season, count, 100.0 * count / sum(count) OVER () AS share_percent FROM base"),
    "delay_bands_daily": ("daily_average_delay",
                          "SELECT time, average_delay, CASE WHEN average_delay >= 60 THEN 'red' "
                          "WHEN average_delay >= 30 THEN 'yellow' ELSE 'green' END AS band FROM base ORDER BY time"),
    "weather_delay_bands": ("delay_by_weather",
                            "SELECT weather_condition, average_delay, total_events, CASE WHEN average_delay >= 60 "
                            "THEN 'red' WHEN average_delay >= 40 THEN 'yellow' ELSE 'green' END AS band FROM base"),
}


def reference_sql() -> dict[str, str]:
    """Query name to a standalone DuckDB statement over the landed tables."""
    out = {name: _with(body) for name, body in QUERIES.items()}
    for name, (base, outer) in DERIVED.items():
        out[name] = _with_base(QUERIES[base], outer)
    return out


def _with_base(base: str, outer: str) -> str:
    return "WITH " + STAR_CTES.strip() + ",\nbase AS (" + base.strip() + ")\n" + outer.strip()
