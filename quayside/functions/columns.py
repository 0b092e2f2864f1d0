"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and
never fail a task under ANSI mode: bad text becomes null instead of raising.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Local season names: the wet season runs from June to October, the dry season is the rest.
WET_SEASON = "Hivernage"
DRY_SEASON = "Saison Seche"
WET_MONTHS = (6, 10)

# A date, then perhaps a time with seconds, a fraction and a zone.
INSTANT = r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?\s*(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?)?)?\s*$"
# Hours and minutes followed by a zone, which Spark reads only with seconds between them.
MINUTES_AND_ZONE = r"([T ][0-9]{1,2}:[0-9]{2})(\s*(Z|UTC|[+-][0-9:]+)\s*)$"
NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Any scalar as text; booleans and numbers render as Spark prints them."""
    return col(c).cast("string")


def parse_instant(c: Column | str) -> Column:
    """ISO instant text ('T' or space, optional seconds, fraction and zone) to a UTC timestamp.

    Text without a zone is read in the session zone, which the jobs pin to UTC. Anything that
    does not parse (junk, 'NaT', empty text, a time or a year alone) becomes null.
    """
    text = as_text(col(c))
    return F.when(text.rlike(INSTANT), F.try_to_timestamp(F.regexp_replace(text, MINUTES_AND_ZONE, "$1:00$2")))


def to_double(c: Column | str) -> Column:
    """Numeric text to double; NaN and non-numbers ('12d' too) become null."""
    text = as_text(col(c))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def to_long(c: Column | str) -> Column:
    """Numeric text to a 64-bit integer, truncating fractions toward zero ('12.5' is 12)."""
    text = as_text(col(c))
    exact = text.try_cast("bigint")
    return F.coalesce(exact, to_double(text).try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """Numeric text to a 32-bit integer, truncating toward zero ('70.9' is 70)."""
    return to_long(c).try_cast("int")


def to_boolean(c: Column | str) -> Column:
    """Boolean text: true, t, yes, y, 1 / false, f, no, n, 0, any case, spaces ignored."""
    text = F.lower(F.trim(as_text(col(c))))
    return (
        F.when(text.isin("true", "t", "yes", "y", "1"), F.lit(True))
        .when(text.isin("false", "f", "no", "n", "0"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def event_time(arrival: Column | str = "arrival_time", departure: Column | str = "departure_time") -> Column:
    """The moment a call is filed under: its arrival, else its departure."""
    return F.coalesce(col(arrival), col(departure))


def event_date(arrival: Column | str = "arrival_time", departure: Column | str = "departure_time") -> Column:
    """UTC day of the arrival, else of the departure, else null."""
    return F.to_date(event_time(arrival, departure))


def date_key(d: Column | str) -> Column:
    """yyyymmdd integer key of a date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Reverse of date_key."""
    k = col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def season(d: Column | str, wet: str = WET_SEASON, dry: str = DRY_SEASON,
           wet_months: tuple[int, int] = WET_MONTHS) -> Column:
    m = F.month(col(d))
    return F.when(m.isNull(), F.lit(None).cast("string")).when(
        m.between(wet_months[0], wet_months[1]), F.lit(wet)).otherwise(F.lit(dry))


def weather_code_condition(code: Column | str) -> Column:
    """Weather code class: 0 is Sunny, 1 to 3 Cloudy, 4 or more Rain; a null code stays null."""
    c = col(code)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == 0, F.lit("Sunny"))
        .when(c < 4, F.lit("Cloudy"))
        .otherwise(F.lit("Rain"))
    )


def cargo_class(vessel_type: Column | str) -> Column:
    """Cargo family of a vessel type, case-sensitive: Container, Bulk or General."""
    t = col(vessel_type)
    return (
        F.when(t.contains("Container"), F.lit("Container"))
        .when(t.contains("Bulk"), F.lit("Bulk"))
        .otherwise(F.lit("General"))
    )


def number_label(d: Column | str) -> Column:
    """A double as its shortest decimal text, without '.0' on whole numbers ('25', '22.75')."""
    d = col(d)
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
    return F.when(d.isNull(), F.lit(None).cast("string")).when(
        whole, d.cast("bigint").cast("string")).otherwise(d.cast("string"))


def hash_key(text: Column | str) -> Column:
    """Stable 60-bit surrogate key: first 15 hex digits of the MD5 of the text, as an integer."""
    return F.conv(F.substring(F.md5(as_text(col(text))), 1, 15), 16, 10).cast("bigint")


def exact_mean(c: Column | str, places: int = 2) -> Column:
    """Mean of a numeric column computed in decimal and rounded half away from zero.

    Rounding the double mean would misplace values such as 22.745 that have no exact binary
    form; the decimal average keeps them exact for inputs with up to six decimals. Values of
    1e18 and more are left out.
    """
    return F.round(F.avg(col(c).try_cast("decimal(24,6)")), places)


def ordering_struct(columns: Sequence[str]) -> Column:
    """A struct that sorts rows by `columns` ascending with nulls last."""
    parts: list[Column] = []
    for i, name in enumerate(columns):
        parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


def text_fields_key(columns: Iterable[Column | str]) -> Column:
    """Unambiguous text encoding of several values: each is length-prefixed, null is '-'."""
    pieces = []
    for c in columns:
        c = col(c)
        text = as_text(c)
        pieces.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.concat_ws("|", *pieces)


def instant_text(ts: Column | str) -> Column:
    """A timestamp as ISO UTC text with microseconds and a 'Z' ('2025-11-01T05:00:00.000000Z')."""
    return F.date_format(col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines included (trim leaves those)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def json_object(c: Column | str, schema: StructType = StructType()) -> Column:
    """A text that is one JSON object and nothing else, decoded; else null.

    It is read as the first of two items of an array, the second being known. Anything after the
    object would make the array invalid or move that item.
    """
    text, last = as_text(col(c)), "_last"
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{last}":"{last}"}}]')),
                        ArrayType(StructType([*schema.fields, StructField(last, StringType())])), {"allowSingleQuotes": "false"})
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (F.size(items) == 2) & (F.get(items, 1)[last] == last), F.get(items, 0))


def is_json_object(c: Column | str) -> Column:
    """Whether a text is one JSON object and nothing else; false for null."""
    return json_object(c).isNotNull()
