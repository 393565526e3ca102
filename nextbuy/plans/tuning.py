"""Threshold tuning and selection with the stand-in score ``s / (1 + s)`` of the weighted score.

The stand-in replaces the model wherever a score is needed, so that every step from the window
features to the final selection has an exact, checkable result.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import FINAL, VARIANT, Preset
from nextbuy.functions.behavior import stand_in_score
from nextbuy.operators import evaluate, sampling, selection
from nextbuy.operators.profile import score_summary
from nextbuy.plans.inputs import Inputs, published

# Fixed threshold of the single-threshold checks.
EXAMPLE_THRESHOLD = 0.5


def _scored_windows(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    rows = inputs.training_windows.withColumn("score", stand_in_score())
    windows = sampling.eligible_windows(inputs.training_windows, inputs.preset.min_positives)
    return rows, windows


def sweep(inputs: Inputs) -> DataFrame:
    rows, windows = _scored_windows(inputs)
    return evaluate.threshold_sweep(rows, windows, inputs.preset.grid)


def best(inputs: Inputs) -> DataFrame:
    return evaluate.best_thresholds(sweep(inputs))


def final_threshold(inputs: Inputs) -> float:
    """Mean best threshold of the last eligible windows; fails when none is eligible."""
    row = evaluate.trailing_threshold(best(inputs), inputs.preset.trailing_windows).first()
    if row is None or not row["windows"]:
        raise ValueError("no training window has enough positives to tune a threshold")
    return float(row["threshold"])


def scored_candidates(inputs: Inputs) -> DataFrame:
    return inputs.candidates.withColumn("score", stand_in_score())


def f1_at_threshold(spark: SparkSession, tables: str, threshold: float = EXAMPLE_THRESHOLD) -> DataFrame:
    """Confusion counts and F1 of every eligible window at one threshold."""
    rows, windows = _scored_windows(Inputs(spark, tables, keep=True))
    return evaluate.f1_at_threshold(rows, windows, threshold).select("label_day", "tp", "fp", "fn", "f1")


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """F1 of every eligible window at every final grid threshold (0.10 .. 0.94 by 0.01)."""
    return sweep(Inputs(spark, tables, FINAL, keep=True))


def threshold_sweep_variant(spark: SparkSession, tables: str) -> DataFrame:
    """F1 of every eligible window at every coarse grid threshold (0.10 .. 0.90 by 0.05)."""
    return sweep(Inputs(spark, tables, _all_windows(VARIANT), keep=True))


def _all_windows(preset: Preset) -> Preset:
    return replace(preset, earliest_start=None)


def window_best_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Best-F1 threshold of every eligible window, final grid."""
    return best(Inputs(spark, tables, FINAL, keep=True))


def window_best_thresholds_variant(spark: SparkSession, tables: str) -> DataFrame:
    """Best-F1 threshold of every eligible variant window, coarse grid."""
    return best(Inputs(spark, tables, VARIANT, keep=True))


def trailing_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Mean best threshold of the three latest eligible windows; fails when none is eligible."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    final_threshold(inputs)
    return evaluate.trailing_threshold(best(inputs), inputs.preset.trailing_windows)


def mean_window_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Unweighted mean of the best F1 of all eligible windows."""
    return evaluate.mean_f1(best(Inputs(spark, tables, FINAL, keep=True)))


def threshold_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates whose stand-in score reaches the trailing threshold."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    t = final_threshold(inputs)
    return published(selection.threshold_filter(scored_candidates(inputs), t).select("user_id", "item_id", "score"))


def merge_selections(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs passing the trailing threshold or rescued by a last-day cart, each once."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    scored = scored_candidates(inputs)
    hits = selection.threshold_filter(scored, final_threshold(inputs))
    return published(selection.merge_selections(hits, selection.cart_rescue(scored)))


def hybrid_select(spark: SparkSession, tables: str, threshold: float = EXAMPLE_THRESHOLD) -> DataFrame:
    """Target pairs with stand-in score at or above ``threshold`` or a last-day cart."""
    inputs = Inputs(spark, tables, FINAL)
    return published(selection.hybrid_select(scored_candidates(inputs), threshold, inputs.items))


def selection_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many pairs the score rule, the cart rule and the final selection give."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    t = final_threshold(inputs)
    return selection.selection_counts(scored_candidates(inputs), t, inputs.catalog)


def candidate_score_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of the stand-in scores of the prediction candidates."""
    return score_summary(spark, scored_candidates(Inputs(spark, tables, FINAL)).select("score"))


def selected_pairs(inputs: Inputs) -> DataFrame:
    """The final stand-in selection of a preset."""
    t = final_threshold(inputs)
    return selection.hybrid_select(scored_candidates(inputs), t, inputs.items)
