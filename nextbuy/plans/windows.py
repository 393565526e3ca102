"""Jobs that build the sliding-window pair features and their parts.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import VARIANT, WINDOW_DAYS
from nextbuy.operators import features as feat
from nextbuy.operators.clean import attach_category
from nextbuy.operators.model import feature_vectors as vectors
from nextbuy.plans.inputs import Inputs, published

KEY = ["label_day", "user_id", "item_id"]

# Example start date of a single window, inside the log's span.
EXAMPLE_WINDOW_START = dt.date(2014, 12, 10)


def window_pair_features(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled 2-day features of every pair and every training label day."""
    return published(Inputs(spark, tables).training.select(*feat.LABELLED_COLUMNS))


def build_window_features(
    spark: SparkSession, tables: str, start: dt.date = EXAMPLE_WINDOW_START, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Features of one window from its start date; unlabelled candidates when past the log."""
    inputs = Inputs(spark, tables)
    # The window's days and its label day: the only rows this window reads.
    days = inputs.parsed_between(start, start + dt.timedelta(days=window_days))
    rows = feat.build_window(days, inputs.catalog, start, inputs.max_date, window_days)
    return published(rows.select(*feat.LABELLED_COLUMNS))


def prediction_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Unlabelled features of the day after the log ends, no candidate filter."""
    return published(Inputs(spark, tables).prediction.select(*feat.FEATURE_COLUMNS))


def windows_from_date(spark: SparkSession, tables: str, earliest_start: dt.date = VARIANT.earliest_start) -> DataFrame:
    """Labelled features of windows starting on or after ``earliest_start``."""
    inputs = Inputs(spark, tables)
    rows = feat.windows_from(inputs.training, inputs.min_date, earliest_start)
    return published(rows.select(*feat.LABELLED_COLUMNS))


def _prediction_start(inputs: Inputs) -> dt.date:
    return inputs.max_date - dt.timedelta(days=WINDOW_DAYS - 1)


def window_slice(spark: SparkSession, tables: str, start: dt.date | None = None) -> DataFrame:
    """Clean rows of one window (default: the prediction window) with its label day."""
    inputs = Inputs(spark, tables)
    start = _prediction_start(inputs) if start is None else start
    days = inputs.parsed_between(start, start + dt.timedelta(days=WINDOW_DAYS - 1))
    cleaned = attach_category(days, inputs.catalog).select(*inputs.clean.columns)
    return published(feat.slice_window(cleaned, start, WINDOW_DAYS))


def behavior_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rows with one 0/1 flag per behaviour kind."""
    return published(feat.behavior_flags(Inputs(spark, tables).parsed))


def behavior_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rows with their behaviour weight."""
    return published(feat.behavior_weights(Inputs(spark, tables).parsed))


def last_day_flags(spark: SparkSession, tables: str, start: dt.date | None = None) -> DataFrame:
    """Rows of one window (default: the prediction window) with last-day view, cart, buy flags."""
    inputs = Inputs(spark, tables)
    start = _prediction_start(inputs) if start is None else start
    days = inputs.parsed_between(start, start + dt.timedelta(days=WINDOW_DAYS - 1))
    return published(feat.last_day_flags(feat.slice_window(days, start, WINDOW_DAYS)))


def daily_pair_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and pair: actions of each kind, weighted sum and latest time."""
    return published(feat.daily_pair_activity(Inputs(spark, tables).parsed))


def pair_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per training window and pair: behaviour counts, latest time and category."""
    cols = KEY + ["view_cnt", "fav_cnt", "cart_cnt", "buy_cnt", "last_time", "item_category"]
    return published(Inputs(spark, tables).training.select(*cols))


def pair_weighted_score(spark: SparkSession, tables: str) -> DataFrame:
    """Per training window and pair: the weighted sum of its actions."""
    return published(Inputs(spark, tables).training.select(*KEY, "weighted_score"))


def pair_last_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per training window and pair: views, carts and buys on the window's last day."""
    cols = KEY + ["last_day_view_cnt", "last_day_cart_cnt", "last_day_buy_cnt"]
    return published(Inputs(spark, tables).training.select(*cols))


def cart_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Per training window and pair: carts over views plus one."""
    return published(Inputs(spark, tables).training.select(*KEY, "cart_ratio"))


def recency_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Per training window and pair: hours from the latest action to the label day."""
    return published(Inputs(spark, tables).training.select(*KEY, "hours_to_pred"))


def attach_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per training window and pair: 1 when the pair bought on the label day, else 0."""
    return published(Inputs(spark, tables).training.select(*KEY, "label"))


def daily_purchase_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (date, user, item) with a purchase that day."""
    return published(feat.purchase_pairs(Inputs(spark, tables).parsed))


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten model inputs of every labelled feature row as an array of doubles."""
    return published(vectors(Inputs(spark, tables).training))
