"""Optional, repeatable filling of absent port-call fields.

Off by default everywhere: real feeds keep their gaps. When asked for, a missing value is drawn
from an integer range, a one-decimal real range or a list of choices by a hash of a seed, the
column name and the row's key, so the same row always gets the same value on every run and
cluster. `imputed_fields` lists what was filled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    low: float | None = None
    high: float | None = None
    choices: tuple[str, ...] = ()
    decimals: int = 0


# Ranges and choices of the port-call feed's fallbacks.
PORT_CALL_RULES = [
    Rule("vessel_id", 100000, 999999),
    Rule("imo_number", 9000000, 9999999),
    Rule("draft_depth", 8.0, 14.0, decimals=1),
    Rule("quay_number", 1, 15),
    Rule("cargo_volume", 5000, 50000),
    Rule("operation_duration", 8, 48),
    Rule("delay_minutes", 0, 120),
    Rule("weather_condition", choices=("Sunny", "Cloudy", "Partly Cloudy")),
]


def draw(rule: Rule, row: Column, seed: int) -> Column:
    """A repeatable value for one column of the row with the hash `row`."""
    h = F.xxhash64(F.lit(seed), F.lit(rule.column), row)
    if rule.choices:
        return F.element_at(F.array(*[F.lit(c) for c in rule.choices]),
                            (F.pmod(h, F.lit(len(rule.choices))) + 1).cast("int"))
    scale = 10 ** rule.decimals
    span = int(round((rule.high - rule.low) * scale)) + 1
    return (F.lit(int(round(rule.low * scale))) + F.pmod(h, F.lit(span))) / F.lit(scale) if rule.decimals \
        else F.lit(int(rule.low)) + F.pmod(h, F.lit(span))


def impute_fields(df: DataFrame, rules: list[Rule], keys: list[str], seed: int = 7) -> DataFrame:
    """Fill nulls of the ruled columns; adds `imputed_fields`, the sorted names filled per row.

    Rows that agree in all `keys`, with nulls in the same places, get the same values: name every
    column that tells two rows apart.
    """
    types = dict(df.dtypes)
    ruled = {rule.column: rule for rule in rules if rule.column in types}
    # A null and where it stands count too, which a plain hash of the values would skip.
    row = F.xxhash64(*[F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in keys])
    columns = [F.coalesce(F.col(c), draw(ruled[c], row, seed).cast(types[c])).alias(c) if c in ruled else F.col(c)
               for c in df.columns]
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(ruled)]))
    return df.select(*columns, names.alias("imputed_fields"))
