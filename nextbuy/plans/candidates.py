"""Jobs over the prediction window: candidates, the cart rule, targets and the submission file.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import CART, FINAL, VARIANT
from nextbuy.operators import selection
from nextbuy.operators.features import FEATURE_COLUMNS
from nextbuy.plans.inputs import Inputs, published
from nextbuy.session import run_folder
from nextbuy.sources.sinks import read_submission, write_submission as write_pairs


def prediction_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction pairs with a positive weighted score, a last-day view or a last-day cart."""
    return published(Inputs(spark, tables, FINAL).candidates.select(*FEATURE_COLUMNS))


def prediction_candidates_variant(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction pairs with a positive weighted score."""
    return published(Inputs(spark, tables, VARIANT).candidates.select(*FEATURE_COLUMNS))


def cart_rescue(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates carted on the log's last day, whatever their score."""
    return published(selection.cart_rescue(Inputs(spark, tables, FINAL).candidates).select("user_id", "item_id"))


def restrict_to_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates whose item may be recommended."""
    inputs = Inputs(spark, tables, FINAL)
    return published(selection.restrict_to_targets(inputs.candidates, inputs.items).select("user_id", "item_id"))


def last_day_carts(inputs: Inputs) -> DataFrame:
    """Distinct target pairs carted on the last day of the log."""
    carted = inputs.parsed.where((F.col("date") == F.lit(inputs.max_date)) & (F.col("behavior_type") == CART))
    pairs = carted.select("user_id", "item_id").distinct()
    return selection.restrict_to_targets(pairs, inputs.items).select("user_id", "item_id")


def last_day_cart_targets(spark: SparkSession, tables: str) -> DataFrame:
    """The target items each user put in the cart on the last day of the log."""
    return published(last_day_carts(Inputs(spark, tables)))


def write_submission(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the last-day cart pairs as a submission CSV and read it back."""
    path = output or run_folder(spark, "submission")
    write_pairs(last_day_carts(Inputs(spark, tables)), path)
    return read_submission(spark, path)
