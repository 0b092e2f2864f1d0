"""Text that only looks like an instant, a number or a JSON object becomes null and stops no job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quayside.functions import columns as C


def test_only_whole_instants_and_numbers_are_read(spark):
    instants = ["2025-11-02T05:00", "2025-11-02 05:00:01.5Z", "2025-11-02T05:00:00+01:00", "05:00", "2025", "2025-11", "NaT", ""]
    rows = spark.createDataFrame(list(enumerate(instants)), "i int, t string").select("i", C.parse_instant("t").alias("t"))
    assert {r.i for r in rows.collect() if r.t is not None} == {0, 1, 2}
    numbers = {"12": 12, "-3.9": -3, "1e3": 1000, "12d": None, "5f": None, "NaN": None, "x": None, "0x1": None}
    found = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", C.to_int("n").alias("v"))
    assert {r.n: r.v for r in found.collect()} == numbers


def test_a_value_out_of_range_leaves_the_mean_alone(spark):
    rows = spark.createDataFrame([(22.74,), (22.75,), (1e20,)], "t double")
    assert float(rows.agg(C.exact_mean(F.col("t"))).first()[0]) == 22.75


# Made-up texts that only look like JSON objects.
BROKEN_OBJECTS = ['{"a":"1"} x', "{'a':'1'}", '{"a":"1"}<html>', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', '{"a":"1"}]', '{"a":"1"}],[{"a":"2"}', "[1]", "null", "", None]


def test_only_whole_json_objects_pass(spark):
    good = ['{"a":"1"}', ' {"a":"1","b":{"_last":[2]}}\n', "{}"]
    rows = spark.createDataFrame([(t,) for t in good + BROKEN_OBJECTS], "t string")
    assert [r.t for r in rows.where(C.is_json_object("t")).collect()] == good
