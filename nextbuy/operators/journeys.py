"""What led to a purchase: touches, journeys, unbought carts and visits.

Times have hour grain, so the order within an hour is unknown and repeated rows say nothing new. The
operators first fold the log to one row per pair and hour, before anything is shuffled; a pair then has at
most as many rows as the log has hours, however often one account acts. Only these rows are put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.config import BUY, CART, FAVOURITE, VIEW, WINDOW_DAYS

PAIR = ["user_id", "item_id"]


def _when_code(code: int) -> Column:
    """The row's time when it has this behaviour code."""
    return F.when(F.col("behavior_type") == code, F.col("time"))


def _hours(start: Column, end: Column) -> Column:
    return F.timestamp_diff("HOUR", start, end)


def last_touch(log: DataFrame) -> DataFrame:
    """Per purchase row, the pair's last view, favourite or cart at or before its hour.

    Of several touches in that hour the highest code counts. Touch columns are null without any touch.
    """
    code = F.col("behavior_type")
    hours = log.where(code.isin(VIEW, FAVOURITE, CART, BUY)).groupBy(*PAIR, "time").agg(
        F.count_if(code == BUY).alias("purchases"), F.max(F.when(code != BUY, code)).alias("touch_type")
    )
    so_far = Window.partitionBy(*PAIR).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    touch = F.when(F.col("touch_type").isNotNull(), F.struct("touch_type", F.col("time").alias("touch_time")))
    credited = hours.withColumn("touch", F.last(touch, ignorenulls=True).over(so_far)).where("purchases > 0")
    return credited.select(
        *PAIR, F.col("time").alias("purchase_time"), "touch.touch_type", "touch.touch_time",
        _hours(F.col("touch.touch_time"), F.col("time")).alias("hours_before"),
        F.explode(F.array_repeat(F.lit(0), F.col("purchases").cast("int"))).alias("purchase"),
    ).drop("purchase")


def purchase_journeys(log: DataFrame) -> DataFrame:
    """Per pair and hour of purchase, the first view and cart since the purchase before it.

    Hours between the steps are null when a step is missing; a cart before the first view gives a
    negative time from view to cart.
    """
    hours = log.where(F.col("behavior_type").isin(VIEW, CART, BUY)).groupBy(*PAIR, "time").agg(
        *(F.max(_when_code(code)).alias(name) for code, name in ((VIEW, "viewed"), (CART, "carted"), (BUY, "bought")))
    )
    earlier = Window.partitionBy(*PAIR).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    steps = hours.withColumn("journey", F.count("bought").over(earlier)).groupBy(*PAIR, "journey").agg(
        F.max("bought").alias("bought_at"), F.min("viewed").alias("first_view_at"), F.min("carted").alias("first_cart_at")
    )
    view, cart, buy = (F.col(c) for c in ("first_view_at", "first_cart_at", "bought_at"))
    return steps.where(buy.isNotNull()).select(
        *PAIR, buy, view, cart, _hours(view, cart).alias("view_to_cart_hours"),
        _hours(cart, buy).alias("cart_to_buy_hours"), _hours(view, buy).alias("view_to_buy_hours"),
    )


def abandoned_carts(log: DataFrame, max_date: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Carts (pair and hour) without a purchase of the pair from then until ``days`` days after their date.

    ``is_open`` marks those whose time to be bought runs past ``max_date``, the last date of the log.
    """
    hours = log.where(F.col("behavior_type").isin(CART, BUY)).groupBy(*PAIR, "time").agg(
        F.max(_when_code(CART)).alias("cart_time"), F.max(_when_code(BUY)).alias("bought")
    )
    onwards = Window.partitionBy(*PAIR).orderBy("time").rowsBetween(0, Window.unboundedFollowing)
    last_day = F.date_add(F.to_date("cart_time"), days)
    carts = hours.withColumn("next_bought", F.min("bought").over(onwards)).where(F.col("cart_time").isNotNull())
    unbought = carts.where(F.col("next_bought").isNull() | (F.to_date("next_bought") > last_day))
    return unbought.select(*PAIR, "cart_time", (last_day > F.lit(max_date)).alias("is_open"))


def item_hours(log: DataFrame) -> DataFrame:
    """Actions, carts and purchases per user, hour and item: what :func:`count_visits` adds up."""
    code = F.col("behavior_type")
    return log.groupBy("user_id", "time", "item_id").agg(
        F.count("*").alias("action_cnt"), F.count_if(code == CART).alias("cart_cnt"), F.count_if(code == BUY).alias("buy_cnt")
    )


def visit_starts(hours: DataFrame) -> DataFrame:
    """Each distinct (user_id, time) of ``hours`` with the start of its visit.

    A visit goes on as long as the user acts in every hour.
    """
    in_order = Window.partitionBy("user_id").orderBy("time")
    before = F.lag("time").over(in_order)
    starts = F.when(before.isNull() | (_hours(before, F.col("time")) > 1), F.col("time"))
    marked = hours.select("user_id", "time").distinct().withColumn("starts", starts)
    return marked.select("user_id", "time", F.last("starts", ignorenulls=True).over(in_order).alias("visit_start"))


def count_visits(actions: DataFrame, starts: DataFrame) -> DataFrame:
    """One row per visit, from :func:`item_hours` and the visit that each hour belongs to.

    The join is on user and hour, so that an account that never rests is still spread over all tasks.
    """
    return actions.join(starts, ["user_id", "time"]).groupBy("user_id", "visit_start").agg(
        F.max("time").alias("visit_end"), F.sum("action_cnt").alias("action_cnt"),
        F.count_distinct("item_id").alias("item_cnt"), F.sum("cart_cnt").alias("cart_cnt"), F.sum("buy_cnt").alias("buy_cnt"),
    )


def visits(log: DataFrame) -> DataFrame:
    """Every user's visits: runs of rows at most one hour apart."""
    actions = item_hours(log)
    return count_visits(actions, visit_starts(log))
