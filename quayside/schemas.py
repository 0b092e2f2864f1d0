"""Declared schemas of every layer: raw landings, messages, the clean zone and the star.

Raw inputs are declared as text so that a read never depends on schema inference and a
badly typed value never fails a scan; the cleaning layer does the typing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(), "DATE": DateType(), "TIMESTAMP": TimestampType(), "BINARY": BinaryType(),
}


def ddl(text: str) -> StructType:
    """A StructType from a flat 'name TYPE, ...' column list (scalar types only).

    Built without a session, so schemas can be declared at import time.
    """
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


# The 24 fields of a port-call message, with the types the landing stream decodes them to.
PORT_MESSAGE_DDL = """
vessel_id STRING, vessel_name STRING, imo_number BIGINT, flag STRING, vessel_type STRING,
draft_depth DOUBLE, arrival_time STRING, departure_time STRING, port_zone STRING, terminal STRING,
quay_number INT, pilot_required BOOLEAN, status STRING, cargo_type STRING, cargo_volume INT,
operation_duration INT, delay_minutes INT, weather_condition STRING,
sealine STRING, sealine_name STRING, service_code STRING, service_name STRING,
traffic_type STRING, ingestion_timestamp STRING
"""
PORT_MESSAGE_SCHEMA = ddl(PORT_MESSAGE_DDL)
PORT_FIELDS = PORT_MESSAGE_SCHEMA.fieldNames()

# A weather message as published on the live topic.
WEATHER_MESSAGE_DDL = "temperature DOUBLE, humidity INT, condition STRING, timestamp STRING, source STRING"
WEATHER_MESSAGE_SCHEMA = ddl(WEATHER_MESSAGE_DDL)
WEATHER_FIELDS = WEATHER_MESSAGE_SCHEMA.fieldNames()

# Landed port rows: every scalar as text, plus the landing file and optional dimensions.
RAW_PORT_DDL = (
    "src_file STRING, "
    + ", ".join(f"{name} STRING" for name in PORT_FIELDS)
    + ", doc_id STRING, length DOUBLE, width DOUBLE"
)
RAW_PORT_SCHEMA = ddl(RAW_PORT_DDL)

RAW_WEATHER_DDL = (
    "src_file STRING, timestamp STRING, temperature STRING, humidity STRING, "
    "condition STRING, source STRING"
)
RAW_WEATHER_SCHEMA = ddl(RAW_WEATHER_DDL)

CLEAN_PORT_DDL = """
vessel_id STRING, vessel_name STRING, imo_number BIGINT, flag STRING, vessel_type STRING,
draft_depth DOUBLE, arrival_time TIMESTAMP, departure_time TIMESTAMP, port_zone STRING,
terminal STRING, quay_number BIGINT, pilot_required BOOLEAN, status STRING, cargo_type STRING,
cargo_volume BIGINT, operation_duration BIGINT, delay_minutes BIGINT, weather_condition STRING,
sealine STRING, sealine_name STRING, service_code STRING, service_name STRING,
traffic_type STRING, ingestion_timestamp TIMESTAMP, length DOUBLE, width DOUBLE, date DATE
"""
CLEAN_PORT_SCHEMA = ddl(CLEAN_PORT_DDL)
CLEAN_PORT_COLUMNS = CLEAN_PORT_SCHEMA.fieldNames()

CLEAN_WEATHER_DDL = """
timestamp TIMESTAMP, temperature DOUBLE, humidity INT, condition STRING, source STRING,
ingestion_timestamp TIMESTAMP, date DATE
"""
CLEAN_WEATHER_SCHEMA = ddl(CLEAN_WEATHER_DDL)
CLEAN_WEATHER_COLUMNS = CLEAN_WEATHER_SCHEMA.fieldNames()

# Deduplication keys of the clean zone.
PORT_KEY = ["vessel_id", "arrival_time", "departure_time", "status"]
WEATHER_KEY = ["timestamp"]

DIM_DATE_SCHEMA = ddl("""
date_key INT, full_date DATE, year INT, month INT, day INT, day_of_week INT,
day_name STRING, month_name STRING, is_weekend BOOLEAN, season STRING
""")
DIM_VESSEL_SCHEMA = ddl("""
vessel_key BIGINT, imo_number BIGINT, vessel_name STRING, vessel_type STRING, flag STRING,
length DOUBLE, width DOUBLE, gross_tonnage INT
""")
DIM_TERMINAL_SCHEMA = ddl("terminal_key BIGINT, terminal_name STRING, port_zone STRING, operator STRING")
DIM_WEATHER_SCHEMA = ddl("""
weather_key BIGINT, date DATE, avg_temp_celsius DOUBLE, condition STRING,
humidity_percent INT, wind_speed_kmh DOUBLE
""")
FACT_SCHEMA = ddl("""
event_id STRING, date_key INT, vessel_key BIGINT, terminal_key BIGINT, weather_key BIGINT,
cargo_volume BIGINT, delay_minutes INT, operation_duration_hours DOUBLE,
traffic_type STRING, status STRING, created_at TIMESTAMP
""")

STAR_SCHEMAS = {
    "dim_date": DIM_DATE_SCHEMA,
    "dim_vessel": DIM_VESSEL_SCHEMA,
    "dim_terminal": DIM_TERMINAL_SCHEMA,
    "dim_weather": DIM_WEATHER_SCHEMA,
    "fact_port_events": FACT_SCHEMA,
}

# Saved API responses, scraped pages, history files, file drops and topic messages.
FEED_PAYLOAD_SCHEMA = ddl("payload_id BIGINT, feed STRING, fetched_at TIMESTAMP, http_status INT, body STRING")
SCRAPED_PAGE_SCHEMA = ddl("page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING")
HISTORY_LINE_SCHEMA = ddl("file_name STRING, line_no INT, line STRING")
FILE_DROP_SCHEMA = ddl("file_path STRING, body STRING")
TOPIC_MESSAGE_SCHEMA = ddl(
    "topic STRING, msg_partition INT, msg_offset BIGINT, msg_key BINARY, msg_time TIMESTAMP, value STRING"
)

# One vessel row read from a port listing page.
SIGHTING_DDL = (
    "vessel_name STRING, vessel_mmsi BIGINT, vessel_type STRING, flag STRING, "
    "source_url STRING, detected_at STRING"
)
SIGHTING_SCHEMA = ddl(SIGHTING_DDL)
