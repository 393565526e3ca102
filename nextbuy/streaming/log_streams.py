"""Structured Streaming versions of the cleaning, profile and feature jobs.

The behaviour log is read as a stream of Parquet files in arrival order. Rows may arrive days
late; no row is dropped for lateness, so every job's table ends equal to its batch counterpart.

Exactly-once output. Each job keeps its progress (offsets and operator state) in a checkpoint
folder, so a stopped job resumes where it left off. Outputs written from ``foreachBatch`` are
keyed by the micro-batch id and replaced when a batch is replayed, so a replay never adds rows
twice. Where a job upserts, it writes each batch's changed rows under that batch's id and the
table's current content is, per key, the row of the latest batch that wrote the key.

State. The counts per day and pair are kept in their output table alone: a batch adds its own to those
of the days it touches, so no second copy of them is held or saved. Hours and purchases use Spark's state store.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from nextbuy.config import BUY, CART, FAVOURITE, VIEW, WINDOW_DAYS
from nextbuy.functions.behavior import as_text, weighted_sum
from nextbuy.functions.times import readable_hour
from nextbuy.operators import clean
from nextbuy.operators.features import LABELLED_COLUMNS, features_from_daily
from nextbuy.operators.profile import hourly_counts
from nextbuy.session import gathered, reuse, run_folder, tasks_for
from nextbuy.sources.tables import load_items

LOG_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("behavior_type", T.IntegerType()),
        T.StructField("user_geohash", T.StringType()),
        T.StructField("item_category", T.LongType()),
        T.StructField("time", T.StringType()),
    ]
)

DAILY_KEY = ["date", "user_id", "item_id"]
DAILY_COUNTS = ["view_cnt", "fav_cnt", "cart_cnt", "buy_cnt", "other_cnt"]


def read_log_stream(spark: SparkSession, folder: str, pattern: str = "behavior_log*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """The log in ``folder`` as a stream with a declared schema.

    Everything whose name matches ``pattern`` is read, single files and directories of part files
    alike. Fails when nothing matches.
    """
    path = os.path.join(folder, pattern)
    spark.read.schema(LOG_SCHEMA).parquet(path)  # fails on a path without files
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then let it end."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_stream(stream: DataFrame, checkpoint: str, batch_fn=None, mode: str = "append", once: bool = True,
           sink: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(sink)


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str] | None = None) -> None:
    """Write one micro-batch's rows under its id, replacing a replayed batch's earlier write."""
    out = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*(partitions or []), "batch").parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str, with_batch: bool = True) -> DataFrame:
    """The table at ``path``, or an empty one when no batch has written it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + (", batch bigint" if with_batch else ""))


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    cols = [c for c in changes.columns if c not in key and c != "batch"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- ingest


def ingest_log(spark: SparkSession, stream: DataFrame, items: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Clean each arriving row into ``output/clean``; unreadable rows go to ``output/quarantine``."""
    # The catalog is fixed for the stream's life: build it once, not once per micro-batch.
    catalog = reuse(clean.target_catalog(items))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        parsed = df.withColumn("_time", readable_hour(F.col("time")))
        good = parsed.where(F.col("_time").isNotNull()).select(
            "user_id", "item_id", "behavior_type", F.col("_time").alias("time"), F.to_date("_time").alias("date")
        )
        cleaned = clean.attach_category(good, catalog).select(
            as_text("user_id").alias("user_id"), as_text("item_id").alias("item_id"),
            "behavior_type", "time", "date", "item_category",
        )
        write_batch(cleaned, os.path.join(output, "clean"), batch_id)
        write_batch(parsed.where(F.col("_time").isNull()).drop("_time"), os.path.join(output, "quarantine"), batch_id)
        df.unpersist()

    return start_stream(stream, os.path.join(output, "_progress"), batch, once=once)


def ingest_behavior_log_stream(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Stream the log into a clean table and a quarantine table; returns the clean table."""
    output = output or run_folder(spark, "ingest")
    run_until_caught_up(ingest_log(spark, read_log_stream(spark, tables), load_items(spark, tables), output))
    return read_clean_table(spark, output)


def read_clean_table(spark: SparkSession, output: str) -> DataFrame:
    schema = "user_id string, item_id string, behavior_type int, time timestamp_ntz, date date, item_category bigint"
    return read_or_empty(spark, os.path.join(output, "clean"), schema).drop("batch")


def read_quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    schema = LOG_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    return read_or_empty(spark, os.path.join(output, "quarantine"), schema).drop("batch")


# ---------------------------------------------------------------- hourly profile


def hourly_profile_stream(spark: SparkSession, stream: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Keep ``output/profile`` equal to the rows per hour of day seen so far."""
    parsed = stream.select(readable_hour(F.col("time")).alias("time"))
    counts = hourly_counts(parsed)

    def batch(df: DataFrame, batch_id: int) -> None:
        # Complete mode: every batch carries the whole profile (at most 24 rows).
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, "profile"))

    return start_stream(counts, os.path.join(output, "_progress"), batch, mode="complete", once=once)


def streaming_hourly_counts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Rows per hour of day, kept current as the log streams in."""
    output = output or run_folder(spark, "hourly-stream")
    run_until_caught_up(hourly_profile_stream(spark, read_log_stream(spark, tables), output))
    return read_or_empty(spark, os.path.join(output, "profile"), "hour int, count bigint", with_batch=False)


# ---------------------------------------------------------------- daily pair activity


def _daily_counts(rows: DataFrame, tasks: int) -> DataFrame:
    code = F.col("behavior_type")
    return gathered(rows, ["user_id", "item_id"], tasks).groupBy(*DAILY_KEY).agg(
        F.count_if(code == VIEW).alias("view_cnt"),
        F.count_if(code == FAVOURITE).alias("fav_cnt"),
        F.count_if(code == CART).alias("cart_cnt"),
        F.count_if(code == BUY).alias("buy_cnt"),
        F.count_if(~code.isin(VIEW, FAVOURITE, CART, BUY) | code.isNull()).alias("other_cnt"),
        F.max("time").alias("last_time"),
    )


DAILY_SCHEMA = (
    "date date, user_id bigint, item_id bigint, view_cnt bigint, fav_cnt bigint, cart_cnt bigint, "
    "buy_cnt bigint, other_cnt bigint, last_time timestamp_ntz"
)


def _latest_daily(changes: DataFrame) -> DataFrame:
    """The latest row of every (date, user, item), its pair's rows together in one task.

    Counts and times only grow from batch to batch, so the latest are the largest.
    """
    rows = gathered(changes, ["user_id", "item_id"], tasks_for(changes.sparkSession, changes.count()))
    return rows.groupBy(*DAILY_KEY).agg(*(F.max(c).alias(c) for c in (*DAILY_COUNTS, "last_time")))


def _with_earlier(counts: DataFrame, earlier: DataFrame) -> DataFrame:
    """The keys of ``counts`` with what ``earlier`` holds for them added."""
    both = counts.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    added = both.groupBy(*DAILY_KEY).agg(
        *(F.sum(c).alias(c) for c in DAILY_COUNTS), F.max("last_time").alias("last_time"), F.bool_or("new").alias("new")
    )
    return added.where("new").drop("new")


def read_daily_table(spark: SparkSession, output: str) -> DataFrame:
    """Current per-day pair counts: the latest row of every (date, user, item)."""
    daily = _latest_daily(read_or_empty(spark, os.path.join(output, "daily"), DAILY_SCHEMA))
    return daily.select(
        *DAILY_KEY, "view_cnt", "fav_cnt", "cart_cnt", "buy_cnt", "other_cnt",
        weighted_sum(F.col("view_cnt"), F.col("fav_cnt"), F.col("cart_cnt"), F.col("buy_cnt")).alias("weighted_score"),
        "last_time",
    )


def daily_activity_stream(spark: SparkSession, stream: DataFrame, output: str, once: bool = True,
                          after_batch=None) -> StreamingQuery:
    """Upsert the changed (date, user, item) rows of every batch into ``output/daily``.

    Each changed key is written with its whole counts, so the latest row of a key is its value; a late
    row changes the row of its own date only. A repeated batch reads only what the batches before it wrote.
    """
    path = os.path.join(output, "daily")

    def batch(df: DataFrame, batch_id: int) -> None:
        own = reuse(_daily_counts(clean.parsed_log(df), tasks_for(spark, df.count())))
        dates = [r["date"] for r in own.select("date").distinct().collect()]  # one row per day
        earlier = read_or_empty(spark, path, DAILY_SCHEMA).where(F.col("batch") < batch_id)
        earlier = earlier.where(F.col("date").isin(dates))
        counts = own
        if dates and not earlier.isEmpty():
            counts = _with_earlier(own, _latest_daily(earlier))
        # Sorted, so readers of a few days skip the rest of a file. A file for every day and task would grow too many.
        write_batch(counts.sortWithinPartitions("date"), path, batch_id)
        if after_batch is not None:
            after_batch(dates, batch_id, own)
        own.unpersist()

    return start_stream(stream, os.path.join(output, "_progress"), batch, once=once)


def streaming_daily_pair_activity(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per-day pair counts kept current as the log streams in."""
    output = output or run_folder(spark, "daily-stream")
    run_until_caught_up(daily_activity_stream(spark, read_log_stream(spark, tables), output))
    daily = read_daily_table(spark, output)
    return daily.select("date", as_text("user_id").alias("user_id"), as_text("item_id").alias("item_id"),
                        *[c for c in daily.columns if c not in DAILY_KEY])


# ---------------------------------------------------------------- purchase pairs


def purchase_pairs_stream(spark: SparkSession, stream: DataFrame, output: str, once: bool = True) -> StreamingQuery:
    """Append each new distinct (date, user, item) purchase to ``output/pairs``."""
    pairs = (
        stream.where(F.col("behavior_type") == BUY)
        .select(readable_hour(F.col("time")).alias("time"), "user_id", "item_id")
        .where(F.col("time").isNotNull())
        .select(F.to_date("time").alias("date"), as_text("user_id").alias("user_id"), as_text("item_id").alias("item_id"))
        .dropDuplicates(DAILY_KEY)
    )
    return start_stream(pairs, os.path.join(output, "_progress"), once=once, sink=os.path.join(output, "pairs"))


def streaming_purchase_pairs(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Distinct daily purchase pairs collected as the log streams in."""
    output = output or run_folder(spark, "purchase-stream")
    run_until_caught_up(purchase_pairs_stream(spark, read_log_stream(spark, tables), output))
    return spark.read.schema("date date, user_id string, item_id string").parquet(os.path.join(output, "pairs"))


# ---------------------------------------------------------------- last-day cart rule


def cart_targets_stream(spark: SparkSession, stream: DataFrame, items: DataFrame, output: str,
                        once: bool = True) -> StreamingQuery:
    """Keep ``output/listing`` equal to the target pairs carted on the latest day seen."""
    targets = reuse(items.select("item_id").distinct())
    parsed = stream.select("user_id", "item_id", "behavior_type", readable_hour(F.col("time")).alias("time")).where(
        F.col("time").isNotNull()
    ).withColumn("date", F.to_date("time"))

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        carts = df.where(F.col("behavior_type") == CART).select(*DAILY_KEY).distinct()
        carts = carts.join(targets, "item_id", "left_semi").select(*DAILY_KEY)
        write_batch(carts, os.path.join(output, "carts"), batch_id, ["date"])
        write_batch(df.agg(F.max("date").alias("max_date")), os.path.join(output, "days"), batch_id)
        df.unpersist()
        latest = spark.read.parquet(os.path.join(output, "days")).agg(F.max("max_date")).first()[0]
        carts_so_far = read_or_empty(spark, os.path.join(output, "carts"), "user_id bigint, item_id bigint, date date")
        listed = carts_so_far.where(F.col("date") == F.lit(latest))
        listed.select("user_id", "item_id").distinct().write.mode("overwrite").parquet(os.path.join(output, "listing"))

    return start_stream(parsed, os.path.join(output, "_progress"), batch, once=once)


def streaming_last_day_cart_targets(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Target pairs carted on the latest day seen, kept current as the log streams in."""
    output = output or run_folder(spark, "cart-stream")
    run_until_caught_up(cart_targets_stream(spark, read_log_stream(spark, tables), load_items(spark, tables), output))
    listed = read_or_empty(spark, os.path.join(output, "listing"), "user_id bigint, item_id bigint", with_batch=False)
    return listed.select(as_text("user_id").alias("user_id"), as_text("item_id").alias("item_id"))


# ---------------------------------------------------------------- window features


def window_features_stream(spark: SparkSession, stream: DataFrame, items: DataFrame, output: str,
                           window_days: int = WINDOW_DAYS, once: bool = True) -> StreamingQuery:
    """Keep per-label-day feature rows in ``output/features`` current as rows arrive.

    After each batch's daily counts are upserted, the label days the batch can change (the
    days of its rows and the ``W`` days after each) are rebuilt from the daily table and
    written under the batch id; the latest batch of a label day holds its current rows.
    """
    catalog = reuse(clean.target_catalog(items))

    def after(dates: list[dt.date], batch_id: int, own: DataFrame) -> None:
        if not dates:
            return
        label_days = sorted({d + dt.timedelta(days=k) for d in dates for k in range(window_days + 1)})
        lo = label_days[0] - dt.timedelta(days=window_days)
        in_reach = F.col("date").between(F.lit(lo), F.lit(label_days[-1]))
        earlier = read_or_empty(spark, os.path.join(output, "daily"), DAILY_SCHEMA).where(F.col("batch") < batch_id)
        # Without earlier rows of these days the batch's own counts are whole, and already together by pair.
        daily = own if earlier.where(in_reach).isEmpty() else read_daily_table(spark, output).where(in_reach)
        rows = features_from_daily(daily, catalog, label_days, window_days)
        write_batch(rows.sortWithinPartitions("label_day"), os.path.join(output, "features"), batch_id)
        write_batch(spark.createDataFrame([(min(dates), max(dates))], "min_date date, max_date date"),
                    os.path.join(output, "bounds"), batch_id)

    return daily_activity_stream(spark, stream, output, once=once, after_batch=after)


def read_window_features(spark: SparkSession, output: str, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Current features: training label days labelled, the day after the last day unlabelled."""
    bounds = spark.read.parquet(os.path.join(output, "bounds")).agg(F.min("min_date"), F.max("max_date")).first()
    lo, hi = bounds[0], bounds[1]
    written = spark.read.parquet(os.path.join(output, "features"))
    newest = written.groupBy("label_day").agg(F.max("batch").alias("batch"))
    current = written.join(F.broadcast(newest), ["label_day", "batch"]).drop("batch")
    first, predict = lo + dt.timedelta(days=window_days), hi + dt.timedelta(days=1)
    current = current.where(F.col("label_day").between(F.lit(first), F.lit(predict)))
    current = current.withColumn(
        "label", F.when(F.col("label_day") <= F.lit(hi), F.col("label")).otherwise(F.lit(None).cast("int"))
    )
    return current.select(
        "label_day", as_text("user_id").alias("user_id"), as_text("item_id").alias("item_id"),
        *[c for c in LABELLED_COLUMNS if c not in ("label_day", "user_id", "item_id")]
    )


def streaming_window_features(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Labelled window features and next-day prediction features, kept current as the log streams in."""
    output = output or run_folder(spark, "features-stream")
    run_until_caught_up(window_features_stream(spark, read_log_stream(spark, tables), load_items(spark, tables), output))
    return read_window_features(spark, output)
