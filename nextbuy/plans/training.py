"""Jobs that prepare training windows, fit the purchase model and score with it.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import FINAL, VARIANT, Preset
from nextbuy.operators import model, sampling
from nextbuy.operators.evaluate import best_thresholds, feature_auc, threshold_sweep
from nextbuy.operators.features import LABELLED_COLUMNS, MODEL_INPUTS
from nextbuy.operators.profile import score_summary
from nextbuy.plans.inputs import Inputs, published
from nextbuy.session import reuse, run_folder, stored


def eligible(inputs: Inputs) -> DataFrame:
    """Eligible windows of the preset's training days."""
    return sampling.eligible_windows(inputs.training_windows, inputs.preset.min_positives)


def quotas(inputs: Inputs) -> DataFrame:
    return sampling.negative_quota(eligible(inputs), inputs.preset.quota)


def balanced(inputs: Inputs, days: list | None = None) -> DataFrame:
    """The balanced rows of the given label days (default: every eligible one)."""
    limits = quotas(inputs)
    if days is not None:
        limits = limits.where(F.col("label_day").isin(days))
    return sampling.balanced_training_set(inputs.training_windows, limits, inputs.preset.seed)


def eligible_days(inputs: Inputs) -> list:
    """Label days of the eligible windows in date order (one small aggregate)."""
    days = [r["label_day"] for r in eligible(inputs).select("label_day").orderBy("label_day").collect()]
    if not days:
        raise ValueError("no training window has enough positives to fit a model")
    return days


def feature_signal_report(spark: SparkSession, tables: str) -> DataFrame:
    """How well each of the model's inputs alone tells next-day buyers from the rest, in every eligible window."""
    inputs = Inputs(spark, tables)
    signal = feature_auc(model.cells(inputs.training_windows, "label_day", "label"), MODEL_INPUTS)
    return signal.where(F.col("positives") >= inputs.preset.min_positives).drop("positives")


def eligible_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Training windows with at least 5 positives, with their class counts."""
    return eligible(Inputs(spark, tables))


def latest_eligible_window(spark: SparkSession, tables: str) -> DataFrame:
    """The label day of the last eligible window; fails when there is none."""
    day = eligible_days(Inputs(spark, tables))[-1]
    return spark.createDataFrame([(day,)], "label_day date")


def negative_quota(spark: SparkSession, tables: str) -> DataFrame:
    """Negatives kept per eligible window, final ratios 3, 2, 1.5."""
    return quotas(Inputs(spark, tables, FINAL))


def negative_quota_variant(spark: SparkSession, tables: str) -> DataFrame:
    """Negatives kept per eligible window, variant ratios 5, 3, 2 (over all training windows)."""
    inputs = Inputs(spark, tables, FINAL)
    return sampling.negative_quota(eligible(inputs), VARIANT.quota)


def sample_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Exactly the quota of negatives of each eligible window, seeded and repeatable."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    rows = sampling.sample_negatives(inputs.training_windows, quotas(inputs), inputs.preset.seed)
    return published(rows.select(*LABELLED_COLUMNS))


def balanced_training_set(spark: SparkSession, tables: str) -> DataFrame:
    """All positives plus the sampled negatives of each eligible window, final preset."""
    return published(balanced(Inputs(spark, tables, FINAL, keep=True)).select(*LABELLED_COLUMNS))


def balanced_training_set_variant(spark: SparkSession, tables: str) -> DataFrame:
    """All positives plus the sampled negatives of each eligible variant window."""
    return published(balanced(Inputs(spark, tables, VARIANT, keep=True)).select(*LABELLED_COLUMNS))


def shuffle_training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The balanced rows with a seeded permutation position per window."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    # The draw is read for the window sizes, the bucket offsets and the rows themselves.
    ordered = sampling.shuffle_rows(reuse(balanced(inputs)), inputs.preset.seed)
    return published(ordered.select(*LABELLED_COLUMNS, "position"))


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Balanced class weight of every training row, counted per window after sampling."""
    weighted = sampling.class_weights(reuse(balanced(Inputs(spark, tables, FINAL, keep=True))))
    return published(weighted.select("label_day", "user_id", "item_id", "label", "weight"))


def fit_models(inputs: Inputs, days: list | None = None, output: str | None = None) -> DataFrame:
    """Fit a model for each label day (default: every eligible one) and save its trees under that day.

    Returns the saved trees, so that nothing read from them repeats a fit.
    """
    days = eligible_days(inputs) if days is None else days
    path = output or run_folder(inputs.spark, "purchase-models")
    trees = model.fit_windows(balanced(inputs, days), inputs.preset.trees)
    trees.write.mode("overwrite").partitionBy("label_day").parquet(path)
    return inputs.spark.read.schema(model.TREES).parquet(path)


def train_window_models(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Fit and save every eligible window's model; one row per window says how it came out.

    ``pos_cnt`` and ``neg_cnt`` count the training rows, ``log_loss`` weighs both classes equally.
    """
    inputs = Inputs(spark, tables, FINAL, keep=True)
    try:
        trees = fit_models(inputs, output=output)
        leaf_rows = F.filter("rows", lambda _, i: F.get("input", i) < 0)
        inputs_used = F.size(F.array_distinct(F.filter("input", lambda column: column >= 0)))
        fitted = trees.groupBy("label_day").agg(
            F.max("tree").alias("trees"),
            F.max(F.size(leaf_rows)).alias("max_leaves"),
            F.min(F.array_min(leaf_rows)).alias("min_leaf_rows"),
            F.max(inputs_used).alias("max_tree_inputs"),
            F.max_by("log_loss", "tree").alias("log_loss"),
        )
        sizes = quotas(inputs).select("label_day", "pos_cnt", F.col("quota").alias("neg_cnt"))
        rows = sizes.join(fitted, "label_day")
        return spark.createDataFrame(rows.collect(), rows.schema)  # one row per day
    finally:
        inputs.release()


def train_purchase_model(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Fit and save the last eligible window's model; returns its trees, one row each."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    try:
        return fit_models(inputs, eligible_days(inputs)[-1:], output)
    finally:
        inputs.release()


def scored_candidates(inputs: Inputs) -> DataFrame:
    """Prediction candidates with their score by the last eligible window's model."""
    day = eligible_days(inputs)[-1]
    return model.score_rows(fit_models(inputs, [day]), inputs.candidates.withColumn("model_day", F.lit(day)))


def score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase probability of every prediction candidate from the last window's model."""
    scored = scored_candidates(Inputs(spark, tables, FINAL, keep=True))
    return published(scored.select("user_id", "item_id", "score"))


def model_score_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of the model's scores over the prediction candidates, each scored once."""
    inputs = Inputs(spark, tables, FINAL, keep=True)
    scores = reuse(scored_candidates(inputs).select("score"))
    try:
        row = score_summary(spark, scores)
        return spark.createDataFrame(row.collect(), row.schema)
    finally:
        scores.unpersist()
        inputs.release()


def backtest(inputs: Inputs, trees: DataFrame) -> DataFrame:
    """Per window with a model: the best threshold over all its rows, and the F1 there.

    Rows with equal model inputs have equal scores, so the sweep reads their counts.
    """
    # Stored, as scoring deals rows by range and so reads them twice.
    counted = stored(model.cells(inputs.training_windows, "label_day", "label"), "window-inputs")
    counted = counted.withColumn("model_day", F.col("label_day"))
    windows = trees.select("label_day").distinct()
    return best_thresholds(threshold_sweep(model.score_rows(trees, counted), windows, inputs.preset.grid, F.col("rows")))


def _metrics(spark: SparkSession, tables: str, preset: Preset) -> DataFrame:
    inputs = Inputs(spark, tables, preset, keep=True)
    try:
        rows = backtest(inputs, fit_models(inputs))
        return spark.createDataFrame(rows.collect(), rows.schema)  # one row per day
    finally:
        inputs.release()


def rolling_backtest_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Tuned threshold and in-sample F1 of every eligible window's own model, final preset."""
    return _metrics(spark, tables, FINAL)


def rolling_backtest_metrics_variant(spark: SparkSession, tables: str) -> DataFrame:
    """Tuned threshold and in-sample F1 per eligible window under the variant preset."""
    return _metrics(spark, tables, VARIANT)
