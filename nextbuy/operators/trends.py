"""Activity by item, category and day: the purchase funnel, trending items and audiences.

All read the log with the item category that each row was logged under (:func:`dated`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import BUY, CART, FAVOURITE, VIEW
from nextbuy.operators.clean import parse_times
from nextbuy.session import gathered

WEEK = 7
TOP_ITEMS = 10

# 2**14 registers: a standard error below 1% of the count, and at most 16 KB for an item and day.
SKETCH_BITS = 14

STEPS = {"view": VIEW, "fav": FAVOURITE, "cart": CART, "buy": BUY}


def dated(log: DataFrame) -> DataFrame:
    """Rows with a readable time, their date and their own category."""
    return parse_times(log).select("user_id", "item_id", "behavior_type", "item_category", F.to_date("time").alias("date"))


def purchase_funnel(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct pairs at each step of the funnel by day and category, by day, by category and overall.

    A pair's steps are folded into four bits per day and category, and the bits of larger groups are those
    of their parts put together. So all levels come from one pass, and a pair counts once in each. The pairs
    are dealt to ``tasks`` tasks, each of which does this for its own.
    """
    pair = ["user_id", "item_id"]
    bits = sum((F.when(F.col("behavior_type") == code, 1 << k).otherwise(0) for k, code in enumerate(STEPS.values())), F.lit(0))
    steps = gathered(log.select("date", "item_category", *pair, "behavior_type"), pair, tasks).groupBy("date", "item_category", *pair).agg(F.bit_or(bits).alias("steps"))
    level = F.explode(F.array(*map(F.lit, ("day_category", "day", "category", "all")))).alias("level")
    of = lambda column, *levels: F.when(F.col("level").isin(*levels), F.col(column)).alias(column)
    parts = steps.select("*", level).select(
        "level", of("date", "day_category", "day"), of("item_category", "day_category", "category"), *pair, "steps"
    )
    group = ["level", "date", "item_category"]
    pairs = parts.groupBy(*group, *pair).agg(F.bit_or("steps").alias("steps"))
    reached = {name: F.col("steps").bitwiseAND(1 << k) > 0 for k, name in enumerate(STEPS)}
    counts = pairs.groupBy(*group).agg(
        *(F.count_if(hit).alias(f"{name}_pairs") for name, hit in reached.items()),
        F.count_if(reached["view"] & reached["buy"]).alias("both"),
    )
    rate = F.when(F.col("view_pairs") > 0, F.col("both") / F.col("view_pairs"))
    return counts.withColumn("buy_rate", rate).drop("both")


def trending_items(log: DataFrame, min_date: dt.date, max_date: dt.date, top: int = TOP_ITEMS, tasks: int | None = None) -> DataFrame:
    """Per date and category, the ``top`` items whose rows rose most against the week before.

    Every item and day is counted once and then added to the two weeks of each date that it belongs to, days
    without rows included. Ties go to the busier item, then to the smaller id. The items are dealt to ``tasks``
    tasks. Each ranks its own and sends at most ``top`` for a date and category.
    """
    key = ["item_category", "item_id"]
    daily = gathered(log.select(*key, "date"), key, tasks).groupBy(*key, "date").agg(F.count("*").alias("rows"))
    dealt = daily.select(*key, "rows", "date", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("age"))
    dealt = dealt.select(*key, "rows", "age", F.date_add("date", F.col("age")).alias("date"))
    dealt = dealt.where(F.col("date").between(F.lit(min_date + dt.timedelta(days=2 * WEEK - 1)), F.lit(max_date)))
    weeks = dealt.groupBy(*key, "date").agg(
        F.sum(F.when(F.col("age") < WEEK, F.col("rows")).otherwise(0)).alias("week_cnt"),
        F.sum(F.when(F.col("age") >= WEEK, F.col("rows")).otherwise(0)).alias("previous_cnt"),
    ).withColumn("rise", F.col("week_cnt") - F.col("previous_cnt")).where("rise > 0")
    best = Window.partitionBy("date", "item_category").orderBy(F.desc("rise"), F.desc("week_cnt"), "item_id")
    ranked = weeks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("date", "item_category", "rank", "item_id", "week_cnt", "previous_cnt", "rise")


def audience_sketches(log: DataFrame) -> DataFrame:
    """Per item and date, a mergeable sketch of the users who acted on the item."""
    return log.groupBy("item_id", "date").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def audience(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct users of every item with a row dated ``first`` to ``last``, from the sketches alone."""
    chosen = sketches.where(F.col("date").between(F.lit(first), F.lit(last)))
    users = F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double")
    return chosen.groupBy("item_id").agg(users.alias("user_cnt"))
