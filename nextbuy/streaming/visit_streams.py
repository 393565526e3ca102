"""Keep every user's visits current while the behaviour log streams in.

``output/actions`` collects what users did in each hour, and ``output/visits`` the changes of the visits: a
visit's row of the latest batch counts, and a visit that was joined to an earlier one leaves a row marked
``gone``. Both carry the id of their micro-batch, so a repeated batch replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextbuy.functions.behavior import as_text
from nextbuy.functions.times import readable_hour
from nextbuy.operators.journeys import count_visits, item_hours
from nextbuy.session import reuse, run_folder
from nextbuy.streaming.log_streams import latest_per_key, read_log_stream, read_or_empty, run_until_caught_up, start_stream, write_batch

KEY = ["user_id", "visit_start"]
COUNTS = ["action_cnt", "item_cnt", "cart_cnt", "buy_cnt"]
VISITS = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, " + ", ".join(f"{c} bigint" for c in COUNTS)
HOUR = dt.timedelta(hours=1)


def joined_visits(visits: DataFrame, hours: DataFrame) -> DataFrame:
    """Put new hours and the visits that they touch together.

    Returns (user_id, visit_start, visit_end, start, end, is_new): every old visit and new hour with its own
    ``start`` and ``end`` and those of the visit that it now belongs to. Visits without new hours are left out.
    """
    old = visits.select("user_id", F.col("visit_start").alias("start"), F.col("visit_end").alias("end"), F.lit(False).alias("is_new"))
    parts = old.unionByName(hours.select("user_id", F.col("time").alias("start"), F.col("time").alias("end"), F.lit(True).alias("is_new")))
    in_order = Window.partitionBy("user_id").orderBy("start", "end", "is_new")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("end").over(before)
    parts = parts.withColumn("opens", F.when(reached.isNull() | (F.col("start") > reached + F.lit(HOUR)), F.col("start")))
    parts = parts.withColumn("visit_start", F.last("opens", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(*KEY)
    parts = parts.withColumns({"visit_end": F.max("end").over(whole), "changed": F.bool_or("is_new").over(whole)})
    return parts.where("changed").select(*KEY, "visit_end", "start", "end", "is_new")


def visits_stream(spark: SparkSession, stream: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Keep ``output`` equal to the visits of all rows seen so far, however late they arrive.

    A batch reads back only visits that end after its first row, and only the days of the visits that it
    changes. An account that never rests has one visit over all days, whose items are counted anew each time.
    """
    rows = stream.select("user_id", "item_id", "behavior_type", readable_hour(F.col("time")).alias("time")).where("time IS NOT NULL")
    actions, visits = os.path.join(output, "actions"), os.path.join(output, "visits")

    def batch(df: DataFrame, batch_id: int) -> None:
        new = reuse(item_hours(df))
        first = new.agg(F.min("time")).first()[0]
        if first is not None:
            write_batch(new.withColumn("date", F.to_date("time")), actions, batch_id, ["date"])
            hours = new.select("user_id", "time").distinct()
            near = read_changes(spark, output).where((F.col("batch") < batch_id) & (F.col("date") >= F.lit((first - HOUR).date())))
            near = current(near).join(hours.select("user_id").distinct(), "user_id", "left_semi")
            parts = reuse(joined_visits(near, hours))
            changed = parts.select(*KEY, "visit_end").distinct()
            days = changed.agg(F.to_date(F.min("visit_start")), F.to_date(F.max("visit_end"))).first()
            seen = spark.read.parquet(actions).where((F.col("batch") <= batch_id) & F.col("date").between(*map(F.lit, days)))
            # Somebody acts in every hour of a visit.
            starts = changed.select(*KEY, F.explode(F.sequence("visit_start", "visit_end", F.lit(HOUR))).alias("time"))
            counted = count_visits(seen.drop("date", "batch"), starts).withColumn("gone", F.lit(False))
            gone = parts.where("NOT is_new AND start <> visit_start").select(
                "user_id", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"),
                *(F.lit(0).cast("bigint").alias(c) for c in COUNTS), F.lit(True).alias("gone"),
            )
            write_batch(counted.unionByName(gone).withColumn("date", F.to_date("visit_end")), visits, batch_id, ["date"])
            parts.unpersist()
        new.unpersist()

    return start_stream(rows, os.path.join(output, "_progress"), batch, once=once)


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """All changes of visits; ``date`` is that of the visit's end, which never moves back."""
    return read_or_empty(spark, os.path.join(output, "visits"), VISITS + ", gone boolean, date date")


def current(changes: DataFrame) -> DataFrame:
    """The visits that stand after all ``changes``."""
    return latest_per_key(changes, KEY).where("NOT gone").drop("gone", "date")


def streaming_user_visits(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every user's visits, kept current as the log streams in."""
    output = output or run_folder(spark, "visit-stream")
    run_until_caught_up(visits_stream(spark, read_log_stream(spark, tables), output))
    visits = current(read_changes(spark, output))
    return visits.select(as_text("user_id").alias("user_id"), "visit_start", "visit_end", *COUNTS)
