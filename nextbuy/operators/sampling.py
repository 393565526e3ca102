"""Class balance of the training windows: eligibility, negative quotas, exact seeded draws.

Draws are exact (the quota, never an approximate fraction) and repeatable whatever the
partitioning: each row gets a seeded hash of its key, and a window keeps its ``quota``
negatives with the smallest hashes. Finding them never sorts a whole window in one task: the
hash's leading bits split a window of ``n`` rows into about ``sqrt(n)`` buckets, a grouped
count per (window, bucket) locates the bucket where the quota is reached, and only that one
bucket, about ``sqrt(n)`` rows, is ranked row by row.

Hashing every negative is the costly part, so it is done once: rows whose hash is small enough to
be drawn are stored, and buckets are counted among those. Should any window have too few of them,
all rows are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import MIN_POSITIVES, SEED, QuotaTiers
from nextbuy.functions.behavior import bucket_bits, draw_bucket, draw_key, draw_prefix
from nextbuy.session import stored

KEY = ["label_day", "user_id", "item_id"]


def eligible_windows(features: DataFrame, min_positives: int = MIN_POSITIVES) -> DataFrame:
    """Label days with at least ``min_positives`` positive rows, with both class counts."""
    return (
        features.groupBy("label_day")
        .agg(F.count_if(F.col("label") == 1).alias("pos_cnt"), F.count_if(F.col("label") == 0).alias("neg_cnt"))
        .where(F.col("pos_cnt") >= min_positives)
    )


def negative_quota(windows: DataFrame, tiers: QuotaTiers) -> DataFrame:
    """``quota = min(neg_cnt, floor(pos_cnt * r))`` with the tier ratio ``r`` of ``pos_cnt``."""
    pos = F.col("pos_cnt")
    ratio = (
        F.when(pos < tiers.small_below, F.lit(float(tiers.small)))
        .when(pos < tiers.medium_below, F.lit(float(tiers.medium)))
        .otherwise(F.lit(float(tiers.large)))
    )
    return windows.select(
        "label_day", "pos_cnt", "neg_cnt", F.least(F.col("neg_cnt"), F.floor(pos * ratio)).cast("bigint").alias("quota")
    )


def _ranked_prefix(rows: DataFrame, limits: DataFrame, limit_col: str, size_col: str, key: str) -> DataFrame:
    """Rows whose rank by ``key`` within their label day is at most the label day's limit.

    ``limits`` holds one row per label day (its limit and its row count), so it is broadcast.
    Rows past the bucket where the limit falls are dropped before anything is ranked.
    """
    bucket = "_bucket"
    rows = rows.join(F.broadcast(limits.select("label_day", limit_col, size_col)), "label_day").withColumn(
        bucket, draw_bucket(draw_prefix(F.col(key)), bucket_bits(F.col(size_col)))
    ).drop(limit_col, size_col)
    counts = rows.groupBy("label_day", bucket).count()
    by_bucket = Window.partitionBy("label_day").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole_day = Window.partitionBy("label_day")
    # A limit above the day's row count takes every row.
    limit = F.least(F.col(limit_col), F.sum("count").over(whole_day))
    cuts = (
        counts.join(F.broadcast(limits), "label_day")
        .withColumn("_limit", limit)
        .withColumn("before", F.coalesce(F.sum("count").over(by_bucket), F.lit(0)))
        .where((F.col("before") < F.col("_limit")) & (F.col("before") + F.col("count") >= F.col("_limit")))
        .select("label_day", F.col(bucket).alias("cut_bucket"), (F.col("_limit") - F.col("before")).alias("need"))
    )
    # Only rows up to the cut bucket (about the limit) go on; each bucket is ranked on its own.
    kept = rows.join(F.broadcast(cuts), "label_day").where(F.col(bucket) <= F.col("cut_bucket"))
    in_bucket = Window.partitionBy("label_day", bucket).orderBy(key, "user_id", "item_id")
    ranked = kept.withColumn("_rank", F.row_number().over(in_bucket))
    chosen = ranked.where((F.col(bucket) < F.col("cut_bucket")) | (F.col("_rank") <= F.col("need")))
    return chosen.drop("cut_bucket", "need", bucket, "_rank")


def collected(days: DataFrame) -> DataFrame:
    """A table of one row per day, held by itself so that later steps don't build it from the log again."""
    return days.sparkSession.createDataFrame(days.toArrow(), days.schema)


def _drawable(negatives: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Negatives with their draw key: of each window the stored rows with the smallest, at least its quota."""
    # Keys are even, so this share of them holds the quota but for a chance below one in a trillion.
    share = (F.col("quota") + 8 * F.sqrt("quota") + 32) / F.col("neg_cnt")
    bound = F.when(share < 1, F.lower(F.lpad(F.hex(F.floor(share * 2**32).cast("bigint")), 8, "0")))
    # The day's text comes from the few quotas, as making it for every row takes as long as the hash.
    days = collected(quotas.select("label_day", bound.alias("_bound"), F.col("label_day").cast("string").alias("_day")))
    keyed = negatives.join(F.broadcast(days), "label_day").withColumn(
        "_key", draw_key(seed, "negatives", "_day", "user_id", "item_id")
    )
    rows = stored(keyed.where(F.col("_bound").isNull() | (F.col("_key") < F.col("_bound"))), "drawable-negatives")
    found = {r["label_day"]: r["count"] for r in rows.groupBy("label_day").count().collect()}
    cut = {r["label_day"] for r in days.where("_bound is not null").collect()}
    short = [r for r in quotas.collect() if r["label_day"] in cut and found.get(r["label_day"], 0) < r["quota"]]
    return keyed if short else rows


def sample_negatives(features: DataFrame, quotas: DataFrame, seed: int = SEED) -> DataFrame:
    """Exactly ``quota`` label-0 rows of each window in ``quotas``, each at most once."""
    quotas = collected(quotas)
    drawable = _drawable(features.where(F.col("label") == 0), quotas, seed)
    return _ranked_prefix(drawable, quotas, "quota", "neg_cnt", "_key").select(*features.columns)


def balanced_training_set(features: DataFrame, quotas: DataFrame, seed: int = SEED) -> DataFrame:
    """Every positive of each window in ``quotas`` plus its sampled negatives."""
    quotas = collected(quotas)
    positives = features.where(F.col("label") == 1).join(
        F.broadcast(quotas.select("label_day")), "label_day", "left_semi"
    )
    return positives.unionByName(sample_negatives(features, quotas, seed))


def shuffle_rows(train: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``position``: a seeded permutation ``0 .. n-1`` of each window's rows.

    The position is the row's rank by a seeded hash: bucket counts give each bucket's offset
    and the rows of one bucket are ranked among themselves, so no window is sorted in one task.
    """
    sizes = train.groupBy("label_day").agg(F.count("*").alias("_rows"))
    keyed = (
        train.withColumn("_key", draw_key(seed, "order", *KEY))
        .join(F.broadcast(sizes), "label_day")
        .withColumn("_bucket", draw_bucket(draw_prefix(F.col("_key")), bucket_bits(F.col("_rows"))))
        .drop("_rows")
    )
    counts = keyed.groupBy("label_day", "_bucket").count()
    before = Window.partitionBy("label_day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("label_day", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy("label_day", "_bucket").orderBy("_key", "user_id", "item_id")
    return (
        keyed.join(offsets, ["label_day", "_bucket"])
        .withColumn("position", (F.col("_offset") + F.row_number().over(in_bucket) - 1).cast("bigint"))
        .drop("_key", "_bucket", "_offset")
    )


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weight ``n / (2 * n_label)`` per row, counted per window after sampling."""
    counts = train.groupBy("label_day").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("label") == 1).alias("_n1"),
        F.count_if(F.col("label") == 0).alias("_n0"),
    )
    n_label = F.when(F.col("label") == 1, F.col("_n1")).otherwise(F.col("_n0"))
    return (
        train.join(F.broadcast(counts), "label_day")
        .withColumn("weight", F.col("_n") / (F.lit(2.0) * n_label))
        .drop("_n", "_n1", "_n0")
    )
