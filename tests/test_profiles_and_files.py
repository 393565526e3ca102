"""Strict time checks, the hourly profiling job and the CSV outputs, on rows the tests build."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nextbuy.operators import clean
from nextbuy.sources.tables import read_behavior_log


def _log_folder(folder, times):
    os.makedirs(folder, exist_ok=True)
    n = len(times)
    table = pa.table(
        {
            "user_id": pa.array(range(n), pa.int64()),
            "item_id": pa.array([7] * n, pa.int64()),
            "behavior_type": pa.array([1] * n, pa.int32()),
            "user_geohash": pa.array([None] * n, pa.string()),
            "item_category": pa.array([3] * n, pa.int64()),
            "time": pa.array(times, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, "behavior_log.parquet"))
    return folder


# Made-up hour texts: valid ones, one-digit hours and missing markers; the tests add
# deliberately malformed values to them.
GOOD = ["2014-12-18 09", "2014-12-18 9", "2014-12-18 23", "2014-12-01 00", "2014-12-01 00", None, "", "NaN", "N/A"]


def test_strict_parse_keeps_missing_and_one_digit_hours(spark):
    df = spark.createDataFrame([(t,) for t in GOOD], "time string")
    got = [r["time"] for r in clean.parse_times(df, strict=True).collect()]
    assert sum(t is None for t in got) == 4
    assert sorted(t.hour for t in got if t is not None) == [0, 0, 9, 9, 23]


@pytest.mark.parametrize("bad", ["2014-12-32 10", "2014-12-10 24", "unknown", "18/12/2014 09", "2014-12-0519"])
def test_strict_parse_fails_on_malformed_even_when_counting(spark, bad):
    df = spark.createDataFrame([(t,) for t in GOOD + [bad]], "time string")
    with pytest.raises(PySparkException):
        clean.parse_times(df, strict=True).count()


def test_csv_inputs_are_read_by_header_name(spark, scratch):
    # A made-up one-row log with its columns out of order and an extra column.
    path = os.path.join(scratch, "log.csv")
    with open(path, "w") as f:
        f.write("time,extra,behavior_type,item_id,user_id\n2014-12-18 09,x,3,11,5\n")
    row = read_behavior_log(spark, path, fmt="csv").first()
    assert (row["user_id"], row["item_id"], row["behavior_type"], row["time"]) == (5, 11, 3, "2014-12-18 09")
    assert row["user_geohash"] is None
    assert read_behavior_log(spark, path, fmt="csv").where(F.col("user_id") == 5).count() == 1


def test_null_behaviour_code_fails_even_when_counting(spark):
    # Made-up rows, the second with a missing behaviour code.
    df = spark.createDataFrame(
        [(1, 2, 1, None, 3, "2014-12-18 09"), (1, 2, None, None, 3, "2014-12-18 09")],
        "user_id bigint, item_id bigint, behavior_type int, user_geohash string, item_category bigint, time string",
    )
    with pytest.raises(PySparkException):
        clean.normalize_types(df).count()
    assert clean.normalize_types(df.where("behavior_type is not null")).count() == 1
