"""Publish each day's pair activity once, when the day is closed, while the behaviour log streams in.

A day closes when a time 72 hours past its end has been seen. Until then its counts are part of the running
state; then they go to ``output/published``, and rows that arrive later go to ``output/late``. So the state
holds a few days, however long the stream runs.

The state is rewritten with every micro-batch, in two folders that take turns: a batch reads the one that the
batch before it wrote, which is still there when the batch has to be repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextbuy.config import BUY, CART, FAVOURITE, VIEW
from nextbuy.functions.behavior import as_text
from nextbuy.functions.times import readable_hour
from nextbuy.session import reuse, run_folder
from nextbuy.streaming.log_streams import DAILY_KEY, read_log_stream, read_or_empty, run_until_caught_up, start_stream, write_batch

PATIENCE = dt.timedelta(hours=72)
BEFORE_ALL = dt.date(1900, 1, 1)
KINDS = {"view_cnt": VIEW, "fav_cnt": FAVOURITE, "cart_cnt": CART, "buy_cnt": BUY}
COUNTS = [*KINDS, "other_cnt"]
DAY_COUNTS = "date date, user_id bigint, item_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
CLOCK = "latest timestamp_ntz, closed date"


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAILY_KEY).agg(*(F.sum(c).alias(c) for c in COUNTS))


def _clock(spark: SparkSession, output: str, before: int | None = None) -> tuple[dt.datetime | None, dt.date]:
    """The latest time seen, and the last date that is closed."""
    rows = read_or_empty(spark, os.path.join(output, "clock"), CLOCK)
    latest, closed = (rows if before is None else rows.where(F.col("batch") < before)).agg(F.max("latest"), F.max("closed")).first()
    return latest, closed or BEFORE_ALL


def closed_days_stream(spark: SparkSession, stream: DataFrame, output: str, patience: dt.timedelta = PATIENCE, once: bool = True) -> StreamingQuery:
    """Publish the days that close while ``stream`` is read; a row at most ``patience`` late is never left out."""
    code = F.col("behavior_type")
    kinds = [(code == k).cast("bigint").alias(name) for name, k in KINDS.items()]
    rows = stream.select("user_id", "item_id", "behavior_type", readable_hour(F.col("time")).alias("time")).where("time IS NOT NULL")
    rows = rows.select(F.to_date("time").alias("date"), "user_id", "item_id", "time", *kinds,
                       (~code.isin(*KINDS.values()) | code.isNull()).cast("bigint").alias("other_cnt"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = reuse(df)
        latest, closed = _clock(spark, output, batch_id)
        seen = df.agg(F.max("time")).first()[0]
        if seen is not None:
            latest = max(latest or seen, seen)
        now_closed = closed if latest is None else max(closed, (latest - dt.timedelta(days=1) - patience).date())
        late = F.col("date") <= F.lit(closed)
        write_batch(_added(df.where(late)), os.path.join(output, "late"), batch_id)
        state = read_or_empty(spark, os.path.join(output, "open", str((batch_id + 1) % 2)), DAY_COUNTS, with_batch=False)
        days = reuse(_added(state.where(~late).unionByName(df.where(~late).drop("time"))))
        done = F.col("date") <= F.lit(now_closed)
        write_batch(days.where(done), os.path.join(output, "published"), batch_id)
        days.where(~done).write.mode("overwrite").parquet(os.path.join(output, "open", str(batch_id % 2)))
        _write_clock(spark, output, batch_id, latest, now_closed)
        days.unpersist()
        df.unpersist()

    return start_stream(rows, os.path.join(output, "_progress"), batch, once=once)


def _write_clock(spark: SparkSession, output: str, batch_id: int, latest: dt.datetime | None, closed: dt.date) -> None:
    write_batch(spark.createDataFrame([(latest, closed)], CLOCK), os.path.join(output, "clock"), batch_id)


def close_open_days(spark: SparkSession, output: str) -> None:
    """Publish the days still open, when the log has ended. Rows of these days are late from then on."""
    last = read_or_empty(spark, os.path.join(output, "clock"), CLOCK).agg(F.max("batch")).first()[0]
    latest, closed = _clock(spark, output)
    if latest is None or latest.date() <= closed:
        return
    days = read_or_empty(spark, os.path.join(output, "open", str(last % 2)), DAY_COUNTS, with_batch=False)
    write_batch(days.where(F.col("date") > F.lit(closed)), os.path.join(output, "published-at-end"), last)
    _write_clock(spark, output, last, latest, latest.date())


def read_closed_days(spark: SparkSession, output: str) -> DataFrame:
    """Published and late rows together: per date and pair its counts, and how many of its rows were late."""
    parts = None
    for name in ("published", "published-at-end", "late"):
        part = read_or_empty(spark, os.path.join(output, name), DAY_COUNTS).select(*DAILY_KEY, *COUNTS)
        part = part.withColumn("late_cnt", sum((F.col(c) for c in COUNTS), F.lit(0)) if name == "late" else F.lit(0).cast("bigint"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy(*DAILY_KEY).agg(*(F.sum(c).alias(c) for c in (*COUNTS, "late_cnt")))


def streaming_closed_days(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Pair activity of each day, published once when the day closes, with its late rows."""
    output = output or run_folder(spark, "closed-days")
    run_until_caught_up(closed_days_stream(spark, read_log_stream(spark, tables), output))
    close_open_days(spark, output)
    days = read_closed_days(spark, output)
    return days.select("date", as_text("user_id").alias("user_id"), as_text("item_id").alias("item_id"), *COUNTS, "late_cnt")
