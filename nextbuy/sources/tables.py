"""Readers of the three input tables.

Each reader selects its columns by name, so extra columns in the file are ignored and column order
does not matter. Parquet is the default format; CSV files are read as text and cast, since an
explicit CSV schema would bind by position instead of by header name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "behavior_type": "int",
    "user_geohash": "string",
    "item_category": "bigint",
    "time": "string",
}
ITEM_COLUMNS = {"item_id": "bigint", "item_geohash": "string", "item_category": "bigint"}
SCORE_COLUMNS = {"user_id": "bigint", "item_id": "bigint", "score": "double"}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, path: str, columns: dict[str, str], fmt: str, required: list[str]) -> DataFrame:
    if fmt == "csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    cols = []
    for name, kind in columns.items():
        if name in present:
            cols.append(F.col(name).cast(kind).alias(name) if fmt == "csv" else F.col(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return raw.select(*cols)


def read_behavior_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The behaviour log: one row per logged action, duplicates kept, ``time`` still text."""
    return _read(spark, path, LOG_COLUMNS, fmt, ["user_id", "item_id", "behavior_type", "time"])


def read_target_items(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Listings of the items that may be recommended; an item may have several."""
    return _read(spark, path, ITEM_COLUMNS, fmt, ["item_id"])


def read_score_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Exported purchase scores, one row per scored pair, as stored."""
    return _read(spark, path, SCORE_COLUMNS, fmt, ["score"])


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_behavior_log(spark, table_path(folder, "behavior_log"))


def load_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_target_items(spark, table_path(folder, "target_items"))


def load_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_score_file(spark, table_path(folder, "score_file"))
