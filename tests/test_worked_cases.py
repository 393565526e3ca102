"""Small hand-worked cases: a tiny log through features, selection, thresholds, quotas and summaries."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nextbuy.config import FINAL, VARIANT
from nextbuy.functions.behavior import stand_in_score
from nextbuy.operators import clean, evaluate, features, sampling, selection
from nextbuy.plans import recommend

D = dt.date

# A made-up log: user, item, behaviour code, hour text. The last row's time is junk.
LOG = [
    ("u1", "a", 1, "2014-12-15 10"),
    ("u1", "a", 1, "2014-12-16 09"),
    ("u1", "a", 1, "2014-12-16 09"),
    ("u1", "a", 3, "2014-12-16 23"),
    ("u1", "a", 4, "2014-12-17 08"),
    ("u1", "a", 4, "2014-12-17 09"),
    ("u2", "b", 2, "2014-12-15 00"),
    ("u3", "a", 4, "2014-12-17 12"),
    ("u4", "b", 3, "2014-12-17 22"),
    ("u2", "a", 3, "2014-12-18 20"),
    ("u2", "z", 3, "2014-12-18 21"),
    ("u5", "b", 9, "2014-12-18 01"),
    ("u6", "a", 1, "junk"),
]
ITEMS = [("a", None, 10), ("b", None, 20), ("a", None, 11)]

# label_day, user, item, view, fav, cart, buy, last-day view, cart, buy, weighted, cart ratio, hours, label
EXPECTED_TRAINING = [
    (D(2014, 12, 17), "u1", "a", 3, 0, 1, 0, 2, 1, 0, 0.425034, 0.25, 1.0, 1),
    (D(2014, 12, 17), "u2", "b", 0, 1, 0, 0, 0, 0, 0, 0.645696, 0.0, 48.0, 0),
    (D(2014, 12, 18), "u1", "a", 2, 0, 1, 2, 0, 0, 2, 2.413773, 1 / 3, 15.0, 0),
    (D(2014, 12, 18), "u3", "a", 0, 0, 0, 1, 0, 0, 1, 1.0, 0.0, 12.0, 0),
    (D(2014, 12, 18), "u4", "b", 0, 0, 1, 0, 0, 1, 0, 0.39125, 1.0, 2.0, 0),
]
EXPECTED_PREDICTION = [
    ("u1", "a", 0, 0, 0, 2, 0, 0, 0, 2.0, 0.0, 39.0),
    ("u2", "a", 0, 0, 1, 0, 0, 1, 0, 0.39125, 1.0, 4.0),
    ("u2", "z", 0, 0, 1, 0, 0, 1, 0, 0.39125, 1.0, 3.0),
    ("u3", "a", 0, 0, 0, 1, 0, 0, 0, 1.0, 0.0, 36.0),
    ("u4", "b", 0, 0, 1, 0, 0, 0, 0, 0.39125, 1.0, 26.0),
    ("u5", "b", 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 23.0),
]
NUMERIC = [
    "view_cnt", "fav_cnt", "cart_cnt", "buy_cnt", "last_day_view_cnt", "last_day_cart_cnt",
    "last_day_buy_cnt", "weighted_score", "cart_ratio", "hours_to_pred",
]


@pytest.fixture()
def tiny(spark):
    log = spark.createDataFrame(LOG, "user_id string, item_id string, behavior_type int, time string")
    items = spark.createDataFrame(ITEMS, "item_id string, item_geohash string, item_category bigint")
    parsed = clean.parsed_log(log)
    catalog = clean.target_catalog(items)
    return log, items, parsed, catalog


def close(a, b):
    return math.isclose(a, b, rel_tol=0, abs_tol=5e-7)


def test_cleaning_drops_junk_and_maps_categories(tiny):
    log, items, parsed, catalog = tiny
    cleaned = clean.attach_category(parsed, catalog)
    assert cleaned.count() == len(LOG) - 1
    cats = {r["item_id"]: r["item_category"] for r in cleaned.select("item_id", "item_category").distinct().collect()}
    assert cats == {"a": 11, "b": 20, "z": -1}
    assert [r["time"] for r in clean.rejected_rows(log).collect()] == ["junk"]
    assert clean.log_bounds(parsed) == (D(2014, 12, 15), D(2014, 12, 18))


def test_training_features(tiny):
    _, _, parsed, catalog = tiny
    got = features.training_features(parsed, catalog, D(2014, 12, 15), D(2014, 12, 18))
    rows = sorted(got.collect(), key=lambda r: (r["label_day"], r["user_id"]))
    assert len(rows) == len(EXPECTED_TRAINING)
    for row, want in zip(rows, EXPECTED_TRAINING):
        assert (row["label_day"], row["user_id"], row["item_id"]) == want[:3]
        assert [row[c] for c in NUMERIC[:7]] == list(want[3:10])
        assert close(row["weighted_score"], want[10])
        assert close(row["cart_ratio"], want[11])
        assert row["hours_to_pred"] == want[12]
        assert row["label"] == want[13]


def test_prediction_features_and_candidates(tiny):
    _, _, parsed, catalog = tiny
    got = features.prediction_features(parsed, catalog, D(2014, 12, 18))
    rows = sorted(got.collect(), key=lambda r: (r["user_id"], r["item_id"]))
    assert {r["label_day"] for r in rows} == {D(2014, 12, 19)}
    for row, want in zip(rows, EXPECTED_PREDICTION):
        assert (row["user_id"], row["item_id"]) == want[:2]
        assert [row[c] for c in NUMERIC[:7]] == list(want[2:9])
        assert close(row["weighted_score"], want[9])
        assert row["hours_to_pred"] == want[11]
    for rule in (FINAL.candidate_rule, VARIANT.candidate_rule):
        kept = {(r["user_id"], r["item_id"]) for r in features.filter_candidates(got, rule).collect()}
        assert kept == {(w[0], w[1]) for w in EXPECTED_PREDICTION} - {("u5", "b")}


def test_per_window_build_equals_one_pass(tiny):
    _, _, parsed, catalog = tiny
    one_pass = features.training_features(parsed, catalog, D(2014, 12, 15), D(2014, 12, 18))
    for start in (D(2014, 12, 15), D(2014, 12, 16)):
        single = features.build_window(parsed, catalog, start, D(2014, 12, 18))
        label_day = start + dt.timedelta(days=2)
        want = one_pass.where(F.col("label_day") == F.lit(label_day))
        assert sorted(single.collect()) == sorted(want.collect())
    past = features.build_window(parsed, catalog, D(2014, 12, 17), D(2014, 12, 18))
    assert past.where(F.col("label").isNotNull()).count() == 0
    assert past.count() == 5
    empty = features.build_window(parsed, catalog, D(2014, 11, 1), D(2014, 12, 18))
    assert empty.count() == 0


def test_rows_on_or_after_the_label_day_never_change_features(spark, tiny):
    log, _, parsed, catalog = tiny
    later = spark.createDataFrame(
        [("u1", "a", 1, "2014-12-17 05"), ("u9", "a", 3, "2014-12-17 06")],
        "user_id string, item_id string, behavior_type int, time string",
    )
    more = clean.parsed_log(log.unionByName(later))
    cols = [c for c in features.FEATURE_COLUMNS]
    first = features.window_features(parsed, catalog, D(2014, 12, 17), D(2014, 12, 17)).select(*cols)
    second = features.window_features(more, catalog, D(2014, 12, 17), D(2014, 12, 17)).select(*cols)
    assert sorted(first.collect()) == sorted(second.collect())


def test_stand_in_selection(tiny):
    _, items, parsed, catalog = tiny
    scored = features.filter_candidates(features.prediction_features(parsed, catalog, D(2014, 12, 18))).withColumn(
        "score", stand_in_score()
    )
    chosen = {(r["user_id"], r["item_id"]) for r in selection.hybrid_select(scored, 0.5, items).collect()}
    assert chosen == {("u1", "a"), ("u2", "a"), ("u3", "a")}
    counts = selection.selection_counts(scored, 0.5, catalog).first()
    assert (counts["model_cnt"], counts["rescue_cnt"], counts["final_cnt"]) == (2, 2, 3)
    merged = selection.merge_selections(selection.threshold_filter(scored, 0.5), selection.cart_rescue(scored))
    assert {(r["user_id"], r["item_id"]) for r in merged.collect()} == {("u1", "a"), ("u3", "a"), ("u2", "a"), ("u2", "z")}


def test_no_window_is_eligible(tiny):
    _, _, parsed, catalog = tiny
    feats = features.training_features(parsed, catalog, D(2014, 12, 15), D(2014, 12, 18))
    assert sampling.eligible_windows(feats).count() == 0


@pytest.mark.parametrize(
    "labels, scores, final, variant",
    [
        ([1, 1, 0, 0], [0.9, 0.405, 0.355, 0.05], (0.36, 1.0), (0.40, 1.0)),
        ([1, 0], [0.8, 0.8], (0.10, 2 / 3), (0.10, 2 / 3)),
        ([1, 0], [0.05, 0.9], (0.5, 0.0), (0.5, 0.0)),
        ([0, 0], [0.9, 0.2], (0.5, 0.0), (0.5, 0.0)),
    ],
)
def test_best_thresholds(spark, labels, scores, final, variant):
    day = D(2014, 12, 1)
    rows = spark.createDataFrame([(day, lab, s) for lab, s in zip(labels, scores)], "label_day date, label int, score double")
    windows = spark.createDataFrame([(day,)], "label_day date")
    for preset, want in ((FINAL, final), (VARIANT, variant)):
        best = evaluate.best_thresholds(evaluate.threshold_sweep(rows, windows, preset.grid)).first()
        assert math.isclose(best["threshold"], want[0]) and math.isclose(best["f1"], want[1])


def test_grid_index_matches_brute_force(spark):
    values = [k / 100 for k in range(0, 101)] + [0.29, 0.57, 0.58, 0.1 - 1e-12, 0.945, 0.9999, -0.5, 1.5]
    df = spark.createDataFrame([(v,) for v in values], "score double")
    for preset in (FINAL, VARIANT):
        grid = preset.grid.values
        got = df.select("score", evaluate.grid_index(F.col("score"), preset.grid).alias("j")).collect()
        for row in got:
            want = max([j for j, t in enumerate(grid) if row["score"] >= t], default=-1)
            assert row["j"] == want, (row["score"], preset.name)


def test_trailing_threshold_and_mean_f1(spark):
    metrics = spark.createDataFrame(
        [(D(2014, 12, d), t, f) for d, t, f in [(1, 0.2, 0.1), (2, 0.4, 0.2), (3, 0.5, 0.3), (4, 0.9, 0.6)]],
        "label_day date, threshold double, f1 double",
    )
    row = evaluate.trailing_threshold(metrics).first()
    assert math.isclose(row["threshold"], 0.6) and row["windows"] == 3
    row = evaluate.mean_f1(metrics).first()
    assert math.isclose(row["f1"], 0.3) and row["windows"] == 4


@pytest.mark.parametrize(
    "pos, neg, final, variant",
    [(10, 12, 12, 12), (99, 5000, 297, 495), (100, 5000, 200, 300), (499, 5000, 998, 1497),
     (500, 5000, 750, 1000), (501, 5000, 751, 1002)],
)
def test_negative_quota(spark, pos, neg, final, variant):
    windows = spark.createDataFrame([(D(2014, 12, 1), pos, neg)], "label_day date, pos_cnt bigint, neg_cnt bigint")
    assert sampling.negative_quota(windows, FINAL.quota).first()["quota"] == final
    assert sampling.negative_quota(windows, VARIANT.quota).first()["quota"] == variant


def test_label_join_equals_one_pass_labels(tiny):
    _, _, parsed, catalog = tiny
    one_pass = features.training_features(parsed, catalog, D(2014, 12, 15), D(2014, 12, 18))
    joined = features.attach_labels(one_pass.drop("label"), features.purchase_pairs(parsed))
    assert sorted(joined.select(*one_pass.columns).collect()) == sorted(one_pass.collect())


def test_all_windows_give_the_date_range(tiny):
    _, _, parsed, catalog = tiny
    windows = features.all_window_features(parsed, catalog)
    row = features.bounds_from_windows(windows).first()
    assert (row["min_date"], row["max_date"]) == (D(2014, 12, 15), D(2014, 12, 18))
    training = features.training_features(parsed, catalog, D(2014, 12, 15), D(2014, 12, 18))
    same = windows.where(F.col("label_day").between(F.lit(D(2014, 12, 17)), F.lit(D(2014, 12, 18))))
    assert sorted(same.collect()) == sorted(training.collect())


def test_whole_run_fails_without_an_eligible_window(spark, scratch):
    users, items, codes, times = zip(*LOG)
    pq.write_table(pa.table({"user_id": users, "item_id": items, "behavior_type": pa.array(codes, pa.int32()),
                             "time": times}), os.path.join(scratch, "behavior_log.parquet"))
    ids, geo, cats = zip(*ITEMS)
    pq.write_table(pa.table({"item_id": ids, "item_geohash": pa.array(geo, pa.string()), "item_category": cats}),
                   os.path.join(scratch, "target_items.parquet"))
    out = os.path.join(scratch, "submission")
    with pytest.raises(ValueError):
        recommend.recommend_with_stand_in_score(spark, scratch, out)
    assert not os.path.exists(out)


def test_submission_f1(spark):
    picks = spark.createDataFrame([("u1", "a"), ("u2", "a"), ("u3", "b")], "user_id string, item_id string")
    bought = spark.createDataFrame([("u1", "a"), ("u4", "c")], "user_id string, item_id string")
    row = selection.submission_f1(picks, bought).first()
    assert (row["picked"], row["bought"], row["hits"]) == (3, 2, 1)
    assert close(row["precision"], 1 / 3) and close(row["recall"], 0.5) and close(row["f1"], 0.4)
    none = selection.submission_f1(picks.where(F.lit(False)), bought.where(F.lit(False))).first()
    assert (none["picked"], none["hits"], none["precision"], none["f1"]) == (0, 0, None, 0.0)
