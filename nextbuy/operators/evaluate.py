"""Threshold tuning by F1 for every window at once.

The sweep never rescans a window per threshold. Each scored row is placed at the highest grid
index whose threshold it reaches; one grouped count per (window, index, label) is the whole
pass over the data, and the counts of every threshold follow from a running sum over at most
a few dozen grid points per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import FALLBACK_THRESHOLD, ThresholdGrid


def grid_index(score: Column, grid: ThresholdGrid) -> Column:
    """Highest index ``j`` with ``grid[j] <= score``; -1 below the grid.

    The estimate from ``floor`` is corrected by comparing with the exact grid values
    ``k / 100``, so a score equal to a threshold always reaches it.
    """
    n = len(grid.points)

    def value(j: Column) -> Column:
        return (F.lit(grid.first) + j * F.lit(grid.step)) / F.lit(100.0)

    est = F.floor((score * F.lit(100.0) - F.lit(grid.first)) / F.lit(grid.step)).cast("int")
    est = F.greatest(F.lit(-1), F.least(F.lit(n - 1), est))
    up = F.when((est + 1 <= n - 1) & (value(est + 1) <= score), est + 1).otherwise(est)
    return F.when(score.isNull() | F.isnan(score), F.lit(-1)).otherwise(
        F.when((up >= 0) & (value(up) > score), up - 1).otherwise(up)
    )


def _grid_rows(windows: DataFrame, grid: ThresholdGrid) -> DataFrame:
    points = F.array(*[F.lit(j) for j in range(len(grid.points))])
    return windows.select("label_day", F.explode(points).alias("j")).withColumn(
        "threshold", (F.lit(grid.first) + F.col("j") * F.lit(grid.step)) / F.lit(100.0)
    )


def threshold_sweep(
    scored: DataFrame, windows: DataFrame, grid: ThresholdGrid, rows: Column | None = None
) -> DataFrame:
    """F1 of ``score >= t`` for every window in ``windows`` and every grid threshold.

    ``scored`` holds ``label_day, label, score``; F1 = 2TP / (2TP + FP + FN), 0 when undefined.
    ``rows`` tells how many rows each row stands for (default 1).
    """
    rows = F.lit(1) if rows is None else rows
    hist = (
        scored.join(F.broadcast(windows.select("label_day")), "label_day", "left_semi")
        .withColumn("j", grid_index(F.col("score"), grid))
        .groupBy("label_day", "j")
        .agg(
            F.sum(F.when(F.col("label") == 1, rows).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col("label") == 0, rows).otherwise(0)).alias("neg"),
        )
    )
    totals = hist.groupBy("label_day").agg(F.sum("pos").alias("all_pos"))
    reach = Window.partitionBy("label_day").orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sweep = (
        _grid_rows(windows, grid)
        .join(hist, ["label_day", "j"], "left")
        .join(totals, "label_day", "left")
        .withColumn("tp", F.sum(F.coalesce("pos", F.lit(0))).over(reach))
        .withColumn("fp", F.sum(F.coalesce("neg", F.lit(0))).over(reach))
        .withColumn("fn", F.coalesce(F.col("all_pos"), F.lit(0)) - F.col("tp"))
    )
    return sweep.select("label_day", "threshold", f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom > 0, (F.lit(2.0) * tp) / denom).otherwise(F.lit(0.0))


def f1_at_threshold(scored: DataFrame, windows: DataFrame, threshold: float) -> DataFrame:
    """Confusion counts and F1 of ``score >= threshold`` per window."""
    hit = F.col("score") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    counts = (
        scored.join(F.broadcast(windows.select("label_day")), "label_day", "left_semi")
        .groupBy("label_day")
        .agg(
            F.count_if(hit & pos).alias("tp"),
            F.count_if(hit & ~pos).alias("fp"),
            F.count_if(~hit & pos).alias("fn"),
        )
    )
    return counts.withColumn("f1", f1(F.col("tp"), F.col("fp"), F.col("fn")))


def best_thresholds(sweep: DataFrame) -> DataFrame:
    """Per window, the threshold of highest F1, ties to the lowest; (0.5, 0.0) when all F1 are 0."""
    best = sweep.groupBy("label_day").agg(
        F.max_by("threshold", F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t"))).alias("t"),
        F.max("f1").alias("best_f1"),
    )
    return best.select(
        "label_day",
        F.when(F.col("best_f1") > 0, F.col("t")).otherwise(F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
        F.when(F.col("best_f1") > 0, F.col("best_f1")).otherwise(F.lit(0.0)).alias("f1"),
    )


def trailing_threshold(metrics: DataFrame, windows: int = 3) -> DataFrame:
    """Mean best threshold of the latest ``windows`` windows (all of them if fewer)."""
    latest = Window.orderBy(F.col("label_day").desc())
    return (
        metrics.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") <= windows)
        .agg(F.avg("threshold").alias("threshold"), F.count("*").alias("windows"))
    )


def mean_f1(metrics: DataFrame) -> DataFrame:
    """Unweighted mean of the best F1 over all windows, and how many there are."""
    return metrics.agg(F.avg("f1").alias("f1"), F.count("*").alias("windows"))


def feature_auc(counted: DataFrame, inputs: list[str]) -> DataFrame:
    """Per window and input, how often a buyer's value is above another pair's; equal values count one half.

    ``counted`` holds ``label_day, label``, the inputs and ``rows``, the number of pairs with these values.
    Each input's values are counted once and put in order, so no two pairs are ever compared. Null without
    rows of both labels. ``positives`` counts a window's buyers.
    """
    values = F.explode(F.map_from_arrays(F.array(*map(F.lit, inputs)), F.array(*(F.col(c).cast("double") for c in inputs))))
    side = lambda label: F.sum(F.when(F.col("label") == label, F.col("rows")).otherwise(0))
    counts = counted.select("label_day", "label", "rows", values.alias("feature", "value")).groupBy("label_day", "feature", "value").agg(
        side(1).alias("pos"), side(0).alias("neg")
    )
    lower = Window.partitionBy("label_day", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0)) + F.col("neg") / 2
    pairs = F.sum("pos") * F.sum("neg")
    return counts.withColumn("won", F.col("pos") * below).groupBy("label_day", "feature").agg(
        F.when(pairs > 0, F.sum("won") / pairs).alias("auc"), F.sum("pos").alias("positives")
    )
