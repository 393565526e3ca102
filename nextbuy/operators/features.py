"""Sliding-window pair features and their labels.

For label day ``L`` the window is the ``W`` days ``L-W .. L-1``; a (user, item) pair has a row for
``L`` when it has at least one action in that window. All windows are built in **one pass**:
every log row is fanned out to the ``W`` label days whose window contains its date (and a
purchase also to its own date, where it sets the label), then one grouped aggregate keyed by
``(label_day, user_id, item_id)`` yields counts, last-day counts, latest time and label
together. That is a single shuffle for all windows and no join for the labels. The rows are
brought together by pair before they are fanned out, so each crosses the network once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.config import BUY, CART, FAVOURITE, VIEW, WINDOW_DAYS
from nextbuy.functions.behavior import flag, weight, weighted_sum
from nextbuy.functions.times import hours_until
from nextbuy.operators.clean import attach_category
from nextbuy.session import gathered

FEATURE_COLUMNS = [
    "label_day",
    "user_id",
    "item_id",
    "view_cnt",
    "fav_cnt",
    "cart_cnt",
    "buy_cnt",
    "last_time",
    "item_category",
    "weighted_score",
    "last_day_view_cnt",
    "last_day_cart_cnt",
    "last_day_buy_cnt",
    "cart_ratio",
    "hours_to_pred",
]
LABELLED_COLUMNS = FEATURE_COLUMNS + ["label"]

# The ten model inputs, in their fixed order.
MODEL_INPUTS = [
    "view_cnt",
    "fav_cnt",
    "cart_cnt",
    "buy_cnt",
    "weighted_score",
    "last_day_view_cnt",
    "last_day_cart_cnt",
    "last_day_buy_cnt",
    "cart_ratio",
    "hours_to_pred",
]


PAIR = ["user_id", "item_id"]


def _days(d: dt.date, n: int) -> dt.date:
    return d + dt.timedelta(days=n)


def behavior_flags(log: DataFrame) -> DataFrame:
    """One 0/1 flag per behaviour kind; unknown codes give four zeros."""
    return log.select(
        "user_id",
        "item_id",
        "behavior_type",
        "time",
        flag(VIEW).alias("is_view"),
        flag(FAVOURITE).alias("is_fav"),
        flag(CART).alias("is_cart"),
        flag(BUY).alias("is_buy"),
    )


def behavior_weights(log: DataFrame, weights: dict | None = None) -> DataFrame:
    """The weight of every row by its behaviour code."""
    return log.select("user_id", "item_id", "behavior_type", "time", weight(weights=weights).alias("weight"))


def slice_window(log: DataFrame, start: dt.date, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Rows dated ``start .. start+W-1`` with their label day ``start+W``; may be empty."""
    end = _days(start, window_days - 1)
    return log.where(F.col("date").between(F.lit(start), F.lit(end))).withColumn(
        "label_day", F.lit(_days(start, window_days))
    )


def last_day_flags(sliced: DataFrame) -> DataFrame:
    """Mark views, carts and buys dated on the window's last day (the day before the label day)."""
    last = F.col("date") == F.date_sub("label_day", 1)
    return sliced.select(
        "user_id",
        "item_id",
        "behavior_type",
        "date",
        F.when(last, flag(VIEW)).otherwise(0).alias("last_day_view"),
        F.when(last, flag(CART)).otherwise(0).alias("last_day_cart"),
        F.when(last, flag(BUY)).otherwise(0).alias("last_day_buy"),
    )


def daily_pair_activity(log: DataFrame, weights: dict | None = None) -> DataFrame:
    """Per (date, user, item): actions of each kind, other codes, weighted sum, latest time."""
    code = F.col("behavior_type")
    known = code.isin(VIEW, FAVOURITE, CART, BUY)
    daily = log.groupBy("date", "user_id", "item_id").agg(
        F.count_if(code == VIEW).alias("view_cnt"),
        F.count_if(code == FAVOURITE).alias("fav_cnt"),
        F.count_if(code == CART).alias("cart_cnt"),
        F.count_if(code == BUY).alias("buy_cnt"),
        F.count_if(~known | code.isNull()).alias("other_cnt"),
        F.max("time").alias("last_time"),
    )
    return daily.select(
        "date",
        "user_id",
        "item_id",
        "view_cnt",
        "fav_cnt",
        "cart_cnt",
        "buy_cnt",
        "other_cnt",
        weighted_sum(F.col("view_cnt"), F.col("fav_cnt"), F.col("cart_cnt"), F.col("buy_cnt"), weights).alias(
            "weighted_score"
        ),
        "last_time",
    )


def _offsets(window_days: int, labelled: bool) -> Column:
    feature_days = F.array(*[F.lit(i) for i in range(1, window_days + 1)])
    if not labelled:
        return feature_days
    with_label = F.array(*[F.lit(i) for i in range(0, window_days + 1)])
    return F.when(F.col("behavior_type") == BUY, with_label).otherwise(feature_days)


def window_features(
    log: DataFrame,
    catalog: DataFrame | None,
    first_label_day: dt.date | None,
    last_label_day: dt.date | None,
    window_days: int = WINDOW_DAYS,
    labelled: bool = True,
    weights: dict | None = None,
    whole_log: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Features of every pair and every label day from ``first_label_day`` to ``last_label_day``.

    ``log`` holds ``user_id, item_id, behavior_type, time, date`` (plus ``item_category`` when
    ``catalog`` is None). With ``labelled``, ``label`` is 1 when the pair has a purchase dated
    on the label day; label days must then lie inside the log. ``whole_log`` says the label
    days span the whole log, so no row needs to be dropped by date before the fan-out. With
    no label days given, every label day whose window holds a row is built, partial windows at
    both ends of the log included. ``tasks`` is the number of tasks that the pairs are dealt to.
    """
    keep = ["user_id", "item_id", "behavior_type", "time"]
    if catalog is None:
        keep.append("item_category")
    rows = log
    if first_label_day is not None and not whole_log:
        lo = _days(first_label_day, -window_days)
        hi = last_label_day if labelled else _days(last_label_day, -1)
        rows = log.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    fanned = gathered(rows.select(*keep, "date"), PAIR, tasks).select("*", F.explode(_offsets(window_days, labelled)).alias("offset")).withColumn(
        "label_day", F.date_add("date", F.col("offset"))
    )
    if first_label_day is not None:
        fanned = fanned.where(F.col("label_day").between(F.lit(first_label_day), F.lit(last_label_day)))
    code = F.col("behavior_type")
    in_window = F.col("offset") >= 1
    last_day = F.col("offset") == 1
    aggs = [
        F.count_if(in_window & (code == VIEW)).alias("view_cnt"),
        F.count_if(in_window & (code == FAVOURITE)).alias("fav_cnt"),
        F.count_if(in_window & (code == CART)).alias("cart_cnt"),
        F.count_if(in_window & (code == BUY)).alias("buy_cnt"),
        F.max(F.when(in_window, F.col("time"))).alias("last_time"),
        F.count_if(last_day & (code == VIEW)).alias("last_day_view_cnt"),
        F.count_if(last_day & (code == CART)).alias("last_day_cart_cnt"),
        F.count_if(last_day & (code == BUY)).alias("last_day_buy_cnt"),
        F.count_if(in_window).alias("window_rows"),
    ]
    if labelled:
        aggs.append(F.max(F.when(F.col("offset") == 0, 1).otherwise(0)).alias("label"))
    if catalog is None:
        aggs.append(F.max("item_category").alias("item_category"))
    grouped = fanned.groupBy("label_day", "user_id", "item_id").agg(*aggs).where(F.col("window_rows") > 0)
    if catalog is not None:
        grouped = attach_category(grouped, catalog)
    feats = grouped.select(
        "label_day",
        "user_id",
        "item_id",
        "view_cnt",
        "fav_cnt",
        "cart_cnt",
        "buy_cnt",
        "last_time",
        "item_category",
        weighted_sum(F.col("view_cnt"), F.col("fav_cnt"), F.col("cart_cnt"), F.col("buy_cnt"), weights).alias(
            "weighted_score"
        ),
        "last_day_view_cnt",
        "last_day_cart_cnt",
        "last_day_buy_cnt",
        (F.col("cart_cnt") / (F.col("view_cnt") + F.lit(1.0))).alias("cart_ratio"),
        hours_until(F.col("last_time"), F.col("label_day")).alias("hours_to_pred"),
        *([F.col("label").cast("int").alias("label")] if labelled else []),
    )
    return feats


def all_window_features(
    log: DataFrame, catalog: DataFrame | None, window_days: int = WINDOW_DAYS, weights: dict | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Features of every label day whose window holds a row, from one pass over the log.

    The label days run from ``min_date + 1`` to ``max_date + W``; training windows, the
    prediction window and the log's date range all follow from this one table.
    """
    return window_features(log, catalog, None, None, window_days, True, weights, tasks=tasks)


def bounds_from_windows(windows: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """The log's first and last date, recovered from :func:`all_window_features` output."""
    return windows.agg(
        F.date_sub(F.min("label_day"), 1).alias("min_date"), F.date_sub(F.max("label_day"), window_days).alias("max_date")
    )


def training_features(
    log: DataFrame,
    catalog: DataFrame | None,
    min_date: dt.date,
    max_date: dt.date,
    window_days: int = WINDOW_DAYS,
    weights: dict | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Labelled features of every training label day ``min_date+W .. max_date``."""
    return window_features(
        log, catalog, _days(min_date, window_days), max_date, window_days, True, weights, whole_log=True, tasks=tasks
    )


def prediction_features(
    log: DataFrame,
    catalog: DataFrame | None,
    max_date: dt.date,
    window_days: int = WINDOW_DAYS,
    weights: dict | None = None,
) -> DataFrame:
    """Unlabelled features for the day after the log ends, from its last ``W`` days."""
    label_day = _days(max_date, 1)
    return window_features(log, catalog, label_day, label_day, window_days, labelled=False, weights=weights)


def filter_candidates(features: DataFrame, rule: str = "any_signal") -> DataFrame:
    """Prediction pairs worth scoring.

    ``any_signal``: a positive weighted score, a last-day view or a last-day cart.
    ``score_only``: a positive weighted score.
    """
    positive = F.col("weighted_score") > 0
    if rule == "score_only":
        return features.where(positive)
    if rule == "any_signal":
        return features.where(positive | (F.col("last_day_view_cnt") > 0) | (F.col("last_day_cart_cnt") > 0))
    raise ValueError(f"unknown candidate rule {rule!r}")


def build_window(
    log: DataFrame,
    catalog: DataFrame | None,
    start: dt.date,
    max_date: dt.date,
    window_days: int = WINDOW_DAYS,
    rule: str = "any_signal",
    weights: dict | None = None,
) -> DataFrame:
    """Feature rows of the window starting on ``start``.

    Labelled when the label day lies inside the log; otherwise unlabelled (null label) and
    filtered by the candidate rule. An empty window gives an empty result.
    """
    label_day = _days(start, window_days)
    if label_day <= max_date:
        return window_features(log, catalog, label_day, label_day, window_days, True, weights)
    feats = window_features(log, catalog, label_day, label_day, window_days, False, weights)
    return filter_candidates(feats, rule).withColumn("label", F.lit(None).cast("int"))


def windows_from(
    features: DataFrame, min_date: dt.date, earliest_start: dt.date | None, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Rows whose window starts on or after the later of ``min_date`` and ``earliest_start``."""
    start = min_date if earliest_start is None else max(min_date, earliest_start)
    return features.where(F.col("label_day") >= F.lit(_days(start, window_days)))


def purchase_pairs(log: DataFrame) -> DataFrame:
    """Distinct (date, user, item) with at least one purchase that day."""
    return log.where(F.col("behavior_type") == BUY).select("date", "user_id", "item_id").distinct()


def attach_labels(features: DataFrame, purchases: DataFrame) -> DataFrame:
    """Label 1 when the pair bought on the label day, else 0; never multiplies rows.

    ``purchases`` must be distinct per (date, user, item), as :func:`purchase_pairs` gives.
    """
    bought = purchases.select(
        F.col("date").alias("label_day"), "user_id", "item_id", F.lit(1).alias("bought")
    )
    return features.join(bought, ["label_day", "user_id", "item_id"], "left").withColumn(
        "label", F.coalesce(F.col("bought"), F.lit(0)).cast("int")
    ).drop("bought")


def features_from_daily(
    daily: DataFrame,
    catalog: DataFrame,
    label_days: list[dt.date],
    window_days: int = WINDOW_DAYS,
    weights: dict | None = None,
) -> DataFrame:
    """Labelled window features of the given label days from per-day pair activity.

    ``daily`` is :func:`daily_pair_activity` output (counts per date and pair). Each daily row
    feeds the label days after it and sets the label of its own date, as in
    :func:`window_features`; the result has the same columns. Rows with label days past the
    data carry label 0 and are the caller's to relabel.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(label_days))])
    offsets = F.array(*[F.lit(i) for i in range(0, window_days + 1)])
    fanned = (
        daily.select("*", F.explode(offsets).alias("offset"))
        .withColumn("label_day", F.date_add("date", F.col("offset")))
        .where(F.array_contains(days, F.col("label_day")))
    )
    in_window = F.col("offset") >= 1
    last_day = F.col("offset") == 1

    def window_sum(c: str, cond: Column = in_window) -> Column:
        return F.sum(F.when(cond, F.col(c)).otherwise(0)).cast("bigint")

    grouped = (
        fanned.groupBy("label_day", "user_id", "item_id")
        .agg(
            window_sum("view_cnt").alias("view_cnt"),
            window_sum("fav_cnt").alias("fav_cnt"),
            window_sum("cart_cnt").alias("cart_cnt"),
            window_sum("buy_cnt").alias("buy_cnt"),
            F.max(F.when(in_window, F.col("last_time"))).alias("last_time"),
            window_sum("view_cnt", last_day).alias("last_day_view_cnt"),
            window_sum("cart_cnt", last_day).alias("last_day_cart_cnt"),
            window_sum("buy_cnt", last_day).alias("last_day_buy_cnt"),
            F.count_if(in_window).alias("window_rows"),
            F.max(F.when((F.col("offset") == 0) & (F.col("buy_cnt") > 0), 1).otherwise(0)).alias("label"),
        )
        .where(F.col("window_rows") > 0)
    )
    grouped = attach_category(grouped, catalog)
    return grouped.select(
        *FEATURE_COLUMNS[:9],
        weighted_sum(F.col("view_cnt"), F.col("fav_cnt"), F.col("cart_cnt"), F.col("buy_cnt"), weights).alias(
            "weighted_score"
        ),
        "last_day_view_cnt",
        "last_day_cart_cnt",
        "last_day_buy_cnt",
        (F.col("cart_cnt") / (F.col("view_cnt") + F.lit(1.0))).alias("cart_ratio"),
        hours_until(F.col("last_time"), F.col("label_day")).alias("hours_to_pred"),
        F.col("label").cast("int").alias("label"),
    )
