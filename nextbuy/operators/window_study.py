"""Compare lengths of the feature window by how well they reach and find the next day's purchases."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.config import BUY, CART, FAVOURITE, FINAL, VIEW, ThresholdGrid
from nextbuy.functions.behavior import stand_in_score, weighted_sum
from nextbuy.operators.evaluate import best_thresholds, threshold_sweep
from nextbuy.session import gathered

MOST_DAYS = 7
PAIR = ["user_id", "item_id"]
KINDS = {"view": VIEW, "fav": FAVOURITE, "cart": CART, "buy": BUY}


def activity_by_age(log: DataFrame, first: dt.date, last: dt.date, most_days: int = MOST_DAYS, tasks: int | None = None) -> DataFrame:
    """Per pair and label day ``first`` to ``last``: its actions of each kind by age in days, as arrays.

    ``age`` is that of its latest day with a row (null when it only bought on the label day itself), and
    ``bought`` tells whether it did. The log is read once and its pairs are dealt to ``tasks`` tasks, which
    fold them to one row per pair and day and add each of those to the label days after it.
    """
    code = F.col("behavior_type")
    rows = gathered(log.select(*PAIR, "date", "behavior_type"), PAIR, tasks)
    daily = rows.groupBy(*PAIR, "date").agg(*(F.count_if(code == k).alias(name) for name, k in KINDS.items()))
    ages = F.sequence(F.when(F.col("buy") > 0, 0).otherwise(1), F.lit(most_days))
    dealt = daily.select("*", F.explode(ages).alias("age")).withColumn("label_day", F.date_add("date", F.col("age")))
    dealt = dealt.where(F.col("label_day").between(F.lit(first), F.lit(last)))

    def by_age(kind: str):
        return F.array(*(F.sum(F.when(F.col("age") == k, F.col(kind)).otherwise(0)) for k in range(1, most_days + 1)))

    return dealt.groupBy(*PAIR, "label_day").agg(
        *(by_age(name).alias(name) for name in KINDS), F.min(F.when(F.col("age") > 0, F.col("age"))).alias("age"),
        F.bool_or(F.col("age") == 0).alias("bought"),
    )


def compare_window_lengths(
    log: DataFrame, min_date: dt.date, max_date: dt.date, most_days: int = MOST_DAYS, grid: ThresholdGrid = FINAL.grid,
    tasks: int | None = None,
) -> DataFrame:
    """One row per window length of 1 to ``most_days`` days, over the same label days.

    Label days lie at least ``most_days`` after ``min_date`` and have a purchase. ``mean_f1`` is the mean of
    each day's best F1 when the stand-in score picks the pairs; purchases out of the window's reach count
    as missed. Shorter windows are the first days of the longest, so their counts are running sums.
    """
    pairs = activity_by_age(log, min_date + dt.timedelta(days=most_days), max_date, most_days, tasks)
    # Most pairs did little, so many did the same at the same ages. They are counted before they meet the windows.
    alike = pairs.groupBy("label_day", "bought", "age", *KINDS).agg(F.count("*").alias("rows"))
    within = lambda days: [reduce(add, (F.get(name, F.lit(k)) for k in range(days))) for name in KINDS]
    lengths = F.explode(F.array(*(
        F.struct(F.lit(days).alias("window_days"), weighted_sum(*within(days)).alias("weighted_score")) for days in range(1, most_days + 1)
    ))).alias("window")
    rows = alike.select("label_day", "bought", "age", "rows", lengths).select(
        F.struct("window.window_days", "label_day").alias("label_day"), F.col("bought").cast("int").alias("label"),
        F.coalesce(F.col("age") <= F.col("window.window_days"), F.lit(False)).alias("candidate"), "window.weighted_score", "rows",
    )
    # Few scores differ, so equal rows are counted together once; all that follows reads these counts.
    score = F.when(F.col("candidate"), stand_in_score())
    counted = rows.groupBy("label_day", "label", "candidate", score.alias("score")).agg(F.sum("rows").alias("rows")).persist()
    sizes = counted.groupBy("label_day").agg(
        *(F.sum(F.when(F.expr(hit), F.col("rows")).otherwise(0)).alias(name) for name, hit in
          {"candidate_cnt": "candidate", "bought_cnt": "label = 1", "reachable_cnt": "candidate AND label = 1"}.items())
    ).where("bought_cnt > 0")
    best = best_thresholds(threshold_sweep(counted, sizes, grid, F.col("rows"))).select("label_day", "f1")
    totals = sizes.join(best, "label_day").groupBy("label_day.window_days").agg(
        *(F.sum(c).alias(c) for c in ("candidate_cnt", "bought_cnt", "reachable_cnt")), F.avg("f1").alias("mean_f1")
    )
    every = log.sparkSession.range(1, most_days + 1).select(F.col("id").cast("int").alias("window_days"))
    return every.join(totals, "window_days", "left").select(
        "window_days", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("candidate_cnt", "bought_cnt", "reachable_cnt")),
        (F.col("reachable_cnt") / F.col("bought_cnt")).alias("reach"), "mean_f1",
    )
