"""The boosted-tree operators on rows with a planted signal (small tree counts keep it quick)."""

from __future__ import annotations

import datetime as dt
import os
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from nextbuy.config import FINAL, VARIANT, TreeSettings
from nextbuy.plans import candidates, recommend, training
from nextbuy.plans.inputs import Inputs
from nextbuy.operators import boosting, model
from nextbuy.operators.features import LABELLED_COLUMNS, MODEL_INPUTS


def _rows(spark, n=400, seed=5):
    """Made-up feature rows in which carted pairs mostly buy: a signal the model must find."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        carts = rng.choice([0, 0, 0, 1, 2])
        views = rng.randrange(6)
        label = 1 if carts > 0 and rng.random() < 0.9 else 0
        rows.append(
            (dt.date(2014, 12, 10), i, i % 17, views, 0, carts, 0, dt.datetime(2014, 12, 9, 5), 1,
             views * 0.011 + carts * 0.39, 0, carts, 0, carts / (views + 1.0), float(rng.randrange(1, 48)), label)
        )
    schema = (
        "label_day date, user_id bigint, item_id bigint, view_cnt bigint, fav_cnt bigint, cart_cnt bigint, "
        "buy_cnt bigint, last_time timestamp_ntz, item_category bigint, weighted_score double, "
        "last_day_view_cnt bigint, last_day_cart_cnt bigint, last_day_buy_cnt bigint, cart_ratio double, "
        "hours_to_pred double, label int"
    )
    return spark.createDataFrame(rows, schema).select(*LABELLED_COLUMNS)


def test_feature_vectors_order(spark):
    row = model.feature_vectors(_rows(spark, 3)).first()
    assert len(row["features"]) == len(MODEL_INPUTS) == 10


def test_model_learns_a_planted_signal(spark):
    rows = _rows(spark)
    trees = model.fit_windows(rows, TreeSettings(trees=20, min_rows_per_leaf=5))
    scored = model.score_rows(trees, rows.withColumn("model_day", F.col("label_day")))
    assert scored.count() == rows.count()
    stats = scored.groupBy((F.col("cart_cnt") > 0).alias("carted")).agg(
        F.avg("score").alias("mean"), F.min("score").alias("lo"), F.max("score").alias("hi")
    )
    by = {r["carted"]: r for r in stats.collect()}
    assert 0.0 <= by[False]["lo"] and by[True]["hi"] <= 1.0
    assert by[True]["mean"] > by[False]["mean"] + 0.3


def test_close_counts_stay_apart(spark):
    """Pairs that differ by one view or one cart, with opposite outcomes, get opposite scores."""
    for column, low in (("view_cnt", 4), ("view_cnt", 70), ("cart_cnt", 2), ("cart_cnt", 5)):
        rows = _rows(spark, 200).withColumn("label", (F.col("user_id") % 2).cast("int"))
        rows = rows.withColumns({c: F.lit(0.0 if c in ("weighted_score", "cart_ratio", "hours_to_pred") else 0).cast(rows.schema[c].dataType) for c in MODEL_INPUTS})
        rows = rows.withColumn(column, F.lit(low) + F.col("label").cast("bigint"))
        trees = model.fit_windows(rows, TreeSettings(trees=20, min_rows_per_leaf=5, feature_fraction=1.0))
        scored = model.score_rows(trees, rows.withColumn("model_day", F.col("label_day")))
        means = {r["label"]: r["score"] for r in scored.groupBy("label").agg(F.avg("score").alias("score")).collect()}
        assert means[1] > 0.6 and means[0] < 0.4


def test_windows_fit_separately(spark):
    one = _rows(spark, 200, 1)
    two = _rows(spark, 200, 2).withColumn("label_day", F.lit(dt.date(2014, 12, 11)))
    settings = TreeSettings(trees=3, min_rows_per_leaf=5)
    both = model.fit_windows(one.unionByName(two), settings).orderBy("label_day", "tree").collect()
    alone = [r for part in (one, two) for r in model.fit_windows(part, settings).orderBy("tree").collect()]
    assert both == alone and len(both) == 8


def test_split_and_penalised_leaves_by_hand():
    """Ten rows of each class, apart at input 1; every row starts with chance 0.5."""
    settings = TreeSettings(trees=1, min_rows_per_leaf=5, feature_fraction=1.0, l1_penalty=0.1, l2_penalty=0.1)
    inputs, rows = np.array([[1.0], [2.0]]), np.array([10.0, 10.0])
    (_, first_loss), (tree, _) = boosting.boost(inputs, np.array([0.0, 10.0]), rows, settings)
    column, threshold, left, right, value, sizes = tree
    assert (column, threshold[0], left[0], right[0], sizes) == ([0, -1, -1], 1.0, 1, 2, [20, 10, 10])
    # Each side: derivatives sum to 5 and 2.5, so the step is 0.05 * (5 - 0.1) / (2.5 + 0.1).
    assert value[1:] == pytest.approx([-0.05 * 4.9 / 2.6, 0.05 * 4.9 / 2.6])
    assert first_loss == pytest.approx(np.log(2))


def test_trees_keep_their_limits(spark):
    settings = replace(FINAL.trees, trees=40, max_leaves=4, min_rows_per_leaf=20)
    for r in model.fit_windows(_rows(spark, 600), settings).collect():
        leaves = [n for column, n in zip(r["input"], r["rows"]) if column < 0]
        assert len(leaves) <= 4 and min(leaves) >= 20 and sum(leaves) == 600
        assert len({c for c in r["input"] if c >= 0}) <= 8


def test_window_too_small_to_split_gets_a_constant_model(spark):
    rows = _rows(spark, 30)
    trees = model.fit_windows(rows, FINAL.trees)
    assert trees.count() == 1
    scored = model.score_rows(trees, rows.withColumn("model_day", F.col("label_day")))
    assert {r["score"] for r in scored.collect()} == {0.5}


@pytest.mark.parametrize("tables, preset", [("sf0.001", FINAL), ("odd", FINAL), ("sf0.001", VARIANT)])
def test_whole_run_laws(spark, scratch, tables, preset):
    """Every last-day target cart is selected; every pick is a target candidate; no pair repeats."""
    folder = data_dir(tables)
    quick = replace(preset, trees=replace(preset.trees, trees=4, min_rows_per_leaf=5))
    picks = recommend.recommend(spark, folder, quick, os.path.join(scratch, "out"))
    got = {(r["user_id"], r["item_id"]) for r in picks.collect()}
    assert len(got) == picks.count()
    carts = {(r["user_id"], r["item_id"]) for r in candidates.last_day_cart_targets(spark, folder).collect()}
    assert carts <= got
    allowed = {(r["user_id"], r["item_id"]) for r in candidates.restrict_to_targets(spark, folder).collect()}
    assert got <= allowed


def test_compared_submissions_share_their_windows(spark, monkeypatch):
    """Both runs get inputs with their own preset and one kept table of windows."""
    seen = {}

    def picks(inputs):
        seen[inputs.preset.name] = inputs.windows
        return inputs.candidates.select("user_id", "item_id")

    monkeypatch.setattr(recommend, "model_picks", picks)
    rows = recommend.compare_submissions(spark, data_dir("sf0.001")).collect()
    assert seen["final"] is seen["variant"]
    final = Inputs(spark, data_dir("sf0.001"), FINAL).candidates.count()
    variant = Inputs(spark, data_dir("sf0.001"), VARIANT).candidates.count()
    assert sum(r["found_in"] in ("both", "final") for r in rows) == final
    assert sum(r["found_in"] in ("both", "variant") for r in rows) == variant


@pytest.mark.parametrize("preset", [FINAL, VARIANT], ids=["final", "variant"])
def test_backtest_reports_every_eligible_window(spark, preset):
    quick = replace(preset, trees=replace(preset.trees, trees=3, min_rows_per_leaf=5))
    inputs = Inputs(spark, data_dir("sf0.001"), quick, keep=True)
    trees = training.fit_models(inputs)
    rows = training.backtest(inputs, trees).collect()
    days = training.eligible_days(inputs)
    assert sorted(r["label_day"] for r in rows) == days
    assert {r["label_day"] for r in trees.select("label_day").distinct().collect()} == set(days)
    grid = set(quick.grid.values)
    for r in rows:
        assert 0.0 <= r["f1"] <= 1.0
        assert r["threshold"] in grid or (r["threshold"] == 0.5 and r["f1"] == 0.0)
    inputs.release()


def test_walk_forward_agrees_with_the_holdout(spark):
    """The last day's row equals a run on the log without that day, which can't see the day."""
    quick = replace(FINAL, trees=replace(FINAL.trees, trees=4, min_rows_per_leaf=5))
    days = recommend.walk_forward_backtest(spark, data_dir("sf0.001"), quick).collect()
    last = max(days, key=lambda r: r["label_day"])
    (held_out,) = recommend.holdout_model_f1(spark, data_dir("sf0.001"), quick).collect()
    assert tuple(held_out) == tuple(last)[:7]
    assert all(r["rule_picked_cnt"] <= r["picked_cnt"] and r["rule_hit_cnt"] <= r["hit_cnt"] for r in days)


def test_every_window_is_fitted_in_its_own_task(spark):
    days = [dt.date(2014, 11, 20) + dt.timedelta(days=d) for d in range(29)]
    rows = [(day, k % 2, *[k] * len(MODEL_INPUTS)) for day in days for k in range(4)]
    train = spark.createDataFrame(rows, ["label_day", "label", *MODEL_INPUTS])
    trees = model.fit_windows(train, TreeSettings(trees=1))
    tasks = trees.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("label_day").alias("days")).collect()
    assert len(tasks) == 29 and {r["days"] for r in tasks} == {1}
