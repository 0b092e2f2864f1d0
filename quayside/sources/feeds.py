"""Normalisers of saved API responses: schedules, port-call feeds and three weather feeds.

Each takes a table of saved payloads `(payload_id, feed, fetched_at, http_status, body)` and
decodes the JSON bodies with `from_json` against a declared schema: one projection per payload,
an `inline`/`posexplode` for the items, no shuffle and no Python. Item fields are declared as
text, so a number keeps its decimal text and a mistyped value never drops the whole payload; the
typing rules of each feed are then applied column by column. `fetched_at` stands in for the wall
clock wherever a feed falls back to "now".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, DoubleType, StringType, StructField, StructType

from quayside.functions import columns as C

TEXT = StringType()


def _text_struct(*names: str) -> StructType:
    return StructType([StructField(n, TEXT) for n in names])


SCHEDULE_ITEM = _text_struct("date", "vesselImo", "vesselName", "terminalCode", "terminalName",
                             "sealine", "sealineName", "serviceCode", "serviceName")
SCHEDULE_BODY = StructType([StructField("data", StructType([
    StructField("arrivals", ArrayType(TEXT)), StructField("departures", ArrayType(TEXT))]))])
PORT_CALL_ITEM = _text_struct("mmsi", "ship_name", "imo", "flag", "vessel_type", "draught", "eta", "etd",
                              "zone", "terminal", "status", "commodity", "quantity")
PORT_CALLS_BODY = StructType([StructField("port_calls", ArrayType(TEXT))])
HOURLY_BODY = StructType([StructField("hourly", StructType([
    StructField(n, ArrayType(TEXT)) for n in ("time", "temperature_2m", "relative_humidity_2m", "weather_code")]))])
CURRENT_BODY = StructType([StructField("current", _text_struct("temperature_2m", "relative_humidity_2m",
                                                               "weather_code"))])
CITY_BODY = StructType([
    StructField("main", StructType([StructField("temp", DoubleType()), StructField("humidity", IntegerType())])),
    StructField("weather", ArrayType(StructType([StructField("description", TEXT)]))),
])

# Columns of a staged port call, in order, with their types.
STAGED_CALL_COLUMNS = [
    ("vessel_id", "string"), ("vessel_name", "string"), ("imo_number", "bigint"), ("flag", "string"),
    ("vessel_type", "string"), ("draft_depth", "double"), ("arrival_time", "string"),
    ("departure_time", "string"), ("port_zone", "string"), ("terminal", "string"), ("quay_number", "int"),
    ("pilot_required", "boolean"), ("status", "string"), ("cargo_type", "string"), ("cargo_volume", "int"),
    ("operation_duration", "int"), ("delay_minutes", "int"), ("weather_condition", "string"),
    ("sealine", "string"), ("sealine_name", "string"), ("service_code", "string"), ("service_name", "string"),
    ("traffic_type", "string"), ("ingestion_timestamp", "string"),
]

# Fallback values of the port-call feed and the schedule feed.
SCHEDULE_DEFAULTS = {"vessel_name": "Unknown", "flag": "UNK", "vessel_type": "Container Ship",
                     "port_zone": "Nord", "terminal": "DP World", "cargo_type": "Container"}
PORT_CALL_DEFAULTS = {"vessel_name": "Unknown Vessel", "flag": "UNK", "vessel_type": "Unknown",
                      "port_zone": "Nord", "terminal": "DP World", "status": "Arrived",
                      "cargo_type": "General Cargo"}
CITY_FALLBACK = {"temperature": 30.0, "humidity": 70, "condition": "Sunny"}
CURRENT_SOURCE = "open-meteo-realtime"


def _item(name: str) -> Column:
    return F.col(f"item.{name}")


def _hourly(name: str) -> Column:
    """One hourly array, empty when absent, so zipping pads it with nulls."""
    return F.coalesce(F.col(f"b.hourly.{name}"), F.array().cast("array<string>"))


def ok_payloads(payloads: DataFrame, feed: str) -> DataFrame:
    """Payloads of one feed with HTTP 200 whose body is a JSON object."""
    return payloads.where(
        (F.col("feed") == feed) & (F.col("http_status") == 200) & C.is_json_object("body"))


def _objects(items: Column, schema: StructType) -> Column:
    """The object items of a JSON array read as text, decoded; other items are dropped."""
    kept = F.filter(items, lambda x: F.ltrim(x).startswith("{") & F.json_object_keys(x).isNotNull())
    return F.transform(kept, lambda x: F.from_json(x, schema))


def staged_calls(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Project to the staged port-call layout; absent columns are typed nulls."""
    out = [F.col("payload_id"), F.col("fetched_at")]
    for name, kind in STAGED_CALL_COLUMNS:
        out.append(values.get(name, F.lit(None)).cast(kind).alias(name))
    return df.select(*out)


def schedule_calls(payloads: DataFrame) -> DataFrame:
    """One port call per object item of data.arrivals and data.departures.

    A missing list counts as empty; a null field counts as absent. The vessel id is the IMO as
    decimal text, or the name when the IMO is absent or 0.
    """
    parsed = ok_payloads(payloads, "schedule").select(
        "payload_id", "fetched_at", F.from_json("body", SCHEDULE_BODY).alias("b"))
    tagged = F.concat(
        F.transform(_objects(F.coalesce(F.col("b.data.arrivals"), F.array()), SCHEDULE_ITEM),
                    lambda x: F.struct(F.lit("arrival").alias("tag"), x.alias("item"))),
        F.transform(_objects(F.coalesce(F.col("b.data.departures"), F.array()), SCHEDULE_ITEM),
                    lambda x: F.struct(F.lit("departure").alias("tag"), x.alias("item"))),
    )
    items = parsed.select("payload_id", "fetched_at", F.inline(tagged))
    imo = C.to_long(_item("vesselImo"))
    known_imo = F.when(imo != 0, imo)
    when_text = F.coalesce(_item("date"), C.instant_text("fetched_at"))
    is_arrival = F.col("tag") == "arrival"
    d = SCHEDULE_DEFAULTS
    return staged_calls(items, {
        "vessel_id": F.coalesce(known_imo.cast("string"), _item("vesselName")),
        "vessel_name": F.coalesce(_item("vesselName"), F.lit(d["vessel_name"])),
        "imo_number": known_imo,
        "flag": F.lit(d["flag"]),
        "vessel_type": F.lit(d["vessel_type"]),
        "arrival_time": F.when(is_arrival, when_text),
        "departure_time": F.when(~is_arrival, when_text),
        "port_zone": F.coalesce(_item("terminalCode"), F.lit(d["port_zone"])),
        "terminal": F.coalesce(_item("terminalName"), F.lit(d["terminal"])),
        "pilot_required": F.lit(True),
        "status": F.when(is_arrival, F.lit("Scheduled Arrival")).otherwise(F.lit("Scheduled Departure")),
        "cargo_type": F.coalesce(_item("serviceName"), F.lit(d["cargo_type"])),
        "sealine": _item("sealine"),
        "sealine_name": _item("sealineName"),
        "service_code": _item("serviceCode"),
        "service_name": _item("serviceName"),
        "traffic_type": F.col("tag"),
    })


def port_call_feed(payloads: DataFrame) -> DataFrame:
    """One port call per object item of the port_calls array."""
    parsed = ok_payloads(payloads, "port_calls").select(
        "payload_id", "fetched_at", F.from_json("body", PORT_CALLS_BODY).alias("b"))
    items = parsed.select("payload_id", "fetched_at",
                          F.explode(_objects(F.coalesce(F.col("b.port_calls"), F.array()), PORT_CALL_ITEM))
                          .alias("item"))
    d = PORT_CALL_DEFAULTS
    return staged_calls(items, {
        "vessel_id": _item("mmsi"),
        "vessel_name": F.coalesce(_item("ship_name"), F.lit(d["vessel_name"])),
        "imo_number": C.to_long(_item("imo")),
        "flag": F.coalesce(_item("flag"), F.lit(d["flag"])),
        "vessel_type": F.coalesce(_item("vessel_type"), F.lit(d["vessel_type"])),
        "draft_depth": C.to_double(_item("draught")),
        "arrival_time": F.coalesce(_item("eta"), C.instant_text("fetched_at")),
        "departure_time": _item("etd"),
        "port_zone": F.coalesce(_item("zone"), F.lit(d["port_zone"])),
        "terminal": F.coalesce(_item("terminal"), F.lit(d["terminal"])),
        "status": F.coalesce(_item("status"), F.lit(d["status"])),
        "cargo_type": F.coalesce(_item("commodity"), F.lit(d["cargo_type"])),
        "cargo_volume": C.to_int(_item("quantity")),
    })


def hourly_readings(payloads: DataFrame) -> DataFrame:
    """One reading per position of the hourly arrays, up to the longest; short arrays pad null."""
    parsed = ok_payloads(payloads, "weather_hourly").select(
        "payload_id", F.from_json("body", HOURLY_BODY).alias("b")).where(F.col("b.hourly").isNotNull())
    zipped = F.arrays_zip(_hourly("time").alias("t"), _hourly("temperature_2m").alias("temp"),
                          _hourly("relative_humidity_2m").alias("hum"), _hourly("weather_code").alias("code"))
    rows = parsed.select("payload_id", F.posexplode(zipped).alias("pos", "r"))
    code = C.to_int("r.code")
    return rows.select(
        "payload_id", F.col("pos").cast("int"),
        F.col("r.t").alias("timestamp"),
        C.to_double("r.temp").alias("temperature"),
        C.to_double("r.hum").alias("humidity"),
        code.alias("weather_code"),
        C.weather_code_condition(code).alias("condition"),
    )


def current_readings(payloads: DataFrame) -> DataFrame:
    """One reading per current-weather poll; an absent or null code counts as 0 (Sunny)."""
    parsed = ok_payloads(payloads, "weather_current").select(
        "payload_id", "fetched_at", F.from_json("body", CURRENT_BODY).alias("b"))
    code = F.coalesce(C.to_int("b.current.weather_code"), F.lit(0))
    return parsed.select(
        "payload_id",
        C.to_double("b.current.temperature_2m").alias("temperature"),
        C.to_int("b.current.relative_humidity_2m").alias("humidity"),
        C.weather_code_condition(code).alias("condition"),
        C.instant_text("fetched_at").alias("timestamp"),
        F.lit(CURRENT_SOURCE).alias("source"),
    )


def city_readings(payloads: DataFrame, fallback: bool = False) -> DataFrame:
    """Temperature, humidity and description of city-weather replies.

    A failed call gives no row, or with `fallback` a fixed reading whose `imputed_fields`
    names what was filled in.
    """
    city = payloads.where(F.col("feed") == "weather_city")
    ok = (F.col("http_status") == 200) & C.is_json_object("body")
    parsed = city.where(ok).select("payload_id", F.col("fetched_at").alias("timestamp"),
                                   F.from_json("body", CITY_BODY).alias("b"))
    good = parsed.select(
        "payload_id", "timestamp",
        F.col("b.main.temp").alias("temperature"),
        F.col("b.main.humidity").alias("humidity"),
        F.get(F.col("b.weather"), 0)["description"].alias("condition"),
        F.array().cast("array<string>").alias("imputed_fields"),
    )
    if not fallback:
        return good
    failed = city.where(F.col("http_status") != 200).select(
        "payload_id", F.col("fetched_at").alias("timestamp"),
        F.lit(CITY_FALLBACK["temperature"]).alias("temperature"),
        F.lit(CITY_FALLBACK["humidity"]).alias("humidity"),
        F.lit(CITY_FALLBACK["condition"]).alias("condition"),
        F.array(*[F.lit(n) for n in ("temperature", "humidity", "condition")]).alias("imputed_fields"),
    )
    return good.unionByName(failed)
