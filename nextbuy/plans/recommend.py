"""Whole recommendation runs: from the raw log and target items to the written submission.

A run builds the labelled features of all windows in one pass, fits one boosted-tree model per
eligible window, tunes each window's F1 threshold, scores the prediction candidates with the
last window's model, and keeps the target pairs whose score reaches the mean threshold of the
last three windows or that were carted on the last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import BUY, FINAL, VARIANT, Preset
from nextbuy.operators import evaluate, model, selection
from nextbuy.operators.features import filter_candidates, purchase_pairs
from nextbuy.plans import training, tuning
from nextbuy.plans.inputs import Inputs
from nextbuy.session import run_folder
from nextbuy.sources.sinks import read_submission, write_submission


def model_picks(inputs: Inputs) -> DataFrame:
    """Fit and tune every eligible window, then pick pairs for the day after the log ends."""
    trees = training.fit_models(inputs)
    metrics = training.backtest(inputs, trees)
    threshold = evaluate.trailing_threshold(metrics, inputs.preset.trailing_windows).first()["threshold"]
    # Only target items can be recommended, so only their candidates are scored.
    targets = selection.restrict_to_targets(inputs.candidates, inputs.items)
    last = trees.agg(F.max("label_day")).first()[0]
    scored = model.score_rows(trees.where(F.col("label_day") == last), targets.withColumn("model_day", F.lit(last)))
    return selection.score_or_cart(scored, float(threshold))


def submission(inputs: Inputs, output: str | None = None) -> DataFrame:
    """Run the whole recommender on ``inputs``, write the submission and read it back."""
    path = output or run_folder(inputs.spark, f"recommend-{inputs.preset.name}")
    write_submission(model_picks(inputs), path)
    return read_submission(inputs.spark, path)


def recommend(spark: SparkSession, tables: str, preset: Preset, output: str | None = None) -> DataFrame:
    """The submission of ``preset`` over a folder of tables."""
    inputs = Inputs(spark, tables, preset, keep=True)
    try:
        return submission(inputs, output)
    finally:
        inputs.release()


def recommend_next_day(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Pairs predicted to buy on the day after the log ends, final preset."""
    return recommend(spark, tables, FINAL, output)


def recommend_next_day_variant(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Pairs predicted to buy on the day after the log ends, variant preset."""
    return recommend(spark, tables, VARIANT, output)


def compare_submissions(spark: SparkSession, tables: str, presets: tuple[Preset, Preset] = (FINAL, VARIANT)) -> DataFrame:
    """Which pairs the submissions of the two presets share, and which only one of them has.

    Both runs read the same kept windows, which are built once.
    """
    inputs = Inputs(spark, tables, presets[0], keep=True)
    try:
        inputs.windows  # made before the presets part, so that both have it
        return selection.compare_pairs({preset.name: submission(inputs.under(preset)) for preset in presets})
    finally:
        inputs.release()


def recommend_stand_in(spark: SparkSession, tables: str, preset: Preset, output: str | None = None) -> DataFrame:
    """The whole run of ``preset`` with the stand-in score ``s / (1 + s)`` in place of the model."""
    inputs = Inputs(spark, tables, preset, keep=True)
    path = output or run_folder(spark, f"recommend-stand-in-{preset.name}")
    try:
        write_submission(tuning.selected_pairs(inputs), path)
    finally:
        inputs.release()
    return read_submission(spark, path)


def recommend_with_stand_in_score(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The whole final-preset run with the stand-in score in place of the model."""
    return recommend_stand_in(spark, tables, FINAL, output)


def recommend_with_stand_in_score_variant(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The whole variant run with the stand-in score: windows from 2014-12-01, coarse grid,
    score-only candidates."""
    return recommend_stand_in(spark, tables, VARIANT, output)


def holdout_next_day_f1(spark: SparkSession, tables: str, preset: Preset = FINAL) -> DataFrame:
    """Out-of-sample check of the stand-in recommender on the log's last day.

    The whole stand-in run is repeated on the log without its last day, and its picks are
    scored against the target pairs actually bought on that day: the F1 a submission for that
    day would have earned. The per-window F1 of the tuning step is in-sample; this is not.
    """
    now = Inputs(spark, tables, preset)  # made first, as new inputs drop what others over these tables keep
    last = now.max_date
    past = Inputs(spark, tables, preset, keep=True, before=last)
    picks = tuning.selected_pairs(past)
    bought = now.parsed.where((F.col("date") == F.lit(last)) & (F.col("behavior_type") == BUY))
    bought = selection.restrict_to_targets(bought.select("user_id", "item_id").distinct(), now.items)
    row = selection.submission_f1(picks, bought).first()
    past.release()
    schema = "label_day date, picked bigint, bought bigint, hits bigint, precision double, recall double, f1 double"
    return spark.createDataFrame([(last, *row)], schema)


def holdout_model_f1(spark: SparkSession, tables: str, preset: Preset = FINAL) -> DataFrame:
    """Out-of-sample check of the recommender with its model on the log's last day.

    Everything is fitted and tuned on the log without that day.
    """
    now = Inputs(spark, tables, preset)
    past = Inputs(spark, tables, preset, keep=True, before=now.max_date)
    try:
        day = F.lit(now.max_date).alias("label_day")
        picks = model_picks(past).select(day, "user_id", "item_id", F.lit(0).alias("by_rule"))
        bought = _bought_targets(now).where(F.col("label_day") == day)
        rows = _daily_hits(picks, bought, spark.createDataFrame([(now.max_date,)], "label_day date"))
        rows = rows.drop("rule_picked_cnt", "rule_hit_cnt")
        return spark.createDataFrame(rows.collect(), rows.schema)
    finally:
        past.release()


def walk_forward_backtest(spark: SparkSession, tables: str, preset: Preset = FINAL) -> DataFrame:
    """Out-of-sample result of the recommender for every day on which it could have run.

    A day's picks come from the latest model and the latest thresholds before it. A window's model
    depends on no later row, so one fit of all windows serves every day. ``rule_*`` count the pairs
    carted on the day before, without the model.
    """
    inputs = Inputs(spark, tables, preset, keep=True)
    try:
        trees = training.fit_models(inputs)
        tuned = sorted(tuple(r)[:2] for r in training.backtest(inputs, trees).collect())  # one row per day
        days = []
        for n in range((inputs.max_date - tuned[0][0]).days):
            day = tuned[0][0] + dt.timedelta(days=n + 1)
            past = [w for w in tuned if w[0] < day]
            latest = [threshold for _, threshold in past[-preset.trailing_windows:]]
            days.append((day, past[-1][0], sum(latest) / len(latest)))
        plan = spark.createDataFrame(days, "label_day date, model_day date, threshold double")
        candidates = filter_candidates(inputs.training, preset.candidate_rule).join(F.broadcast(plan), "label_day")
        scored = model.score_rows(trees, selection.restrict_to_targets(candidates, inputs.items))
        carted = F.col("last_day_cart_cnt") > 0
        picks = scored.where((F.col("score") >= F.col("threshold")) | carted).select(
            "label_day", "user_id", "item_id", carted.cast("int").alias("by_rule")
        )
        rows = _daily_hits(picks, _bought_targets(inputs), plan)
        return spark.createDataFrame(rows.collect(), rows.schema)
    finally:
        inputs.release()


def _bought_targets(inputs: Inputs) -> DataFrame:
    bought = purchase_pairs(inputs.parsed).withColumnRenamed("date", "label_day")
    return selection.restrict_to_targets(bought, inputs.items)


def _daily_hits(picks: DataFrame, bought: DataFrame, days: DataFrame) -> DataFrame:
    """Picks against purchases for each of ``days``; a ratio without a denominator is 0."""
    key = ["label_day", "user_id", "item_id"]
    pairs = (
        picks.select(*key, F.lit(1).alias("p"), F.lit(0).alias("b"), F.col("by_rule").alias("r"))
        .unionByName(bought.select(*key, F.lit(0).alias("p"), F.lit(1).alias("b"), F.lit(0).alias("r")))
        .groupBy(*key)
        .agg(F.max("p").alias("p"), F.max("b").alias("b"), F.max("r").alias("r"))
    )
    sums = {"bought_cnt": "b", "picked_cnt": "p", "hit_cnt": "p * b", "rule_picked_cnt": "r", "rule_hit_cnt": "r * b"}
    counts = pairs.groupBy("label_day").agg(*[F.sum(F.expr(e)).alias(name) for name, e in sums.items()])
    daily = days.select("label_day").join(counts, "label_day", "left").fillna(0)

    def ratio(over: Column) -> Column:
        return F.when(over > 0, F.col("hit_cnt") / over).otherwise(0.0)

    return daily.select(
        "label_day",
        "bought_cnt",
        "picked_cnt",
        "hit_cnt",
        ratio(F.col("picked_cnt")).alias("precision"),
        ratio(F.col("bought_cnt")).alias("recall"),
        (2 * ratio(F.col("picked_cnt") + F.col("bought_cnt"))).alias("f1"),
        "rule_picked_cnt",
        "rule_hit_cnt",
    )
