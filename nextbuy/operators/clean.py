"""Cleaning of the behaviour log and the target-item listings.

The clean log keeps every action whose hour text is readable, repeated rows included (they are
real actions), and gives each row its date and the category of its item among the targets.
Identifiers keep their stored type inside the jobs; the published tables show them as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.behavior import as_text
from nextbuy.functions.times import readable_hour, strict_hour

UNKNOWN_CATEGORY = -1


def normalize_types(log: DataFrame) -> DataFrame:
    """Identifiers as decimal text and the behaviour code as an integer; a null code fails."""
    code = F.col("behavior_type").cast("int")
    typed = log.select(
        as_text("user_id").alias("user_id"),
        as_text("item_id").alias("item_id"),
        F.when(code.isNull(), F.raise_error(F.lit("null behavior_type in the log")).cast("int"))
        .otherwise(code)
        .alias("behavior_type"),
        "user_geohash",
        "item_category",
        "time",
    )
    # Keeps every row but makes every code be checked, even under a bare count.
    return typed.where(F.col("behavior_type").isNull() | F.col("behavior_type").isNotNull())


def parse_times(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``time`` text to an hour.

    Lenient: rows whose time is not a valid ``yyyy-MM-dd HH`` are dropped. Strict: missing
    values stay null and any malformed value fails the query.
    """
    if strict:
        parsed = log.withColumn("time", strict_hour(F.col("time")))
        # The filter keeps every row but makes every time be checked, even when a later step
        # (a count, say) reads no column of the rows.
        return parsed.where(F.col("time").isNull() | F.col("time").isNotNull())
    return log.withColumn("time", readable_hour(F.col("time"))).where(F.col("time").isNotNull())


def parsed_log(log: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Readable rows with the parsed hour and its calendar date; ids keep their type.

    With ``first`` and ``last``, only rows dated in that range. Every readable time of those
    days lies between the texts ``first 00`` and ``last 23``, so that text range is also put on
    the raw column, where the Parquet scan can use it to skip row groups of other days.
    """
    rows = log
    if first is not None:
        rows = rows.where(F.col("time").between(F.lit(f"{first.isoformat()} 00"), F.lit(f"{last.isoformat()} 23")))
    parsed = (
        rows.select("user_id", "item_id", "behavior_type", readable_hour(F.col("time")).alias("time"))
        .where(F.col("time").isNotNull())
        .withColumn("date", F.to_date("time"))
    )
    if first is not None:
        parsed = parsed.where(F.col("date").between(F.lit(first), F.lit(last)))
    return parsed


def rejected_rows(log: DataFrame) -> DataFrame:
    """The rows whose time is unreadable, all input columns unchanged."""
    return log.where(readable_hour(F.col("time")).isNull())


def target_catalog(items: DataFrame) -> DataFrame:
    """One row per target item with its largest non-null category, -1 when all are null."""
    return items.groupBy("item_id").agg(
        F.coalesce(F.max("item_category"), F.lit(UNKNOWN_CATEGORY).cast("bigint")).alias("item_category")
    )


def attach_category(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ``item_category`` with the item's target category, -1 when it is not a target.

    The catalog holds one row per item, so the left join never multiplies rows. Spark broadcasts
    it when its estimated size is under the broadcast threshold and shuffles both sides otherwise.
    """
    base = rows.drop("item_category") if "item_category" in rows.columns else rows
    return base.join(catalog, "item_id", "left").withColumn(
        "item_category", F.coalesce(F.col("item_category"), F.lit(UNKNOWN_CATEGORY).cast("bigint"))
    )


def clean_log(log: DataFrame, items: DataFrame) -> DataFrame:
    """The clean log: readable rows, their date and target category (ids keep their type)."""
    clean = attach_category(parsed_log(log), target_catalog(items))
    return clean.select("user_id", "item_id", "behavior_type", "time", "date", "item_category")


def date_range(log: DataFrame) -> DataFrame:
    """One row: the first and last date of a log with a ``date`` column (nulls when empty)."""
    return log.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def log_bounds(log: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last date as Python values (one small aggregate)."""
    row = date_range(log).first()
    return row["min_date"], row["max_date"]
