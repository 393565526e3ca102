"""Properties checked against brute force: exact seeded draws, permutations, order statistics."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextbuy.operators import clean, features, sampling

D = dt.date


def _labelled(spark, n_days=3, per_day=400, seed=7):
    """Made-up labelled rows: about one positive in ten per day."""
    rng = random.Random(seed)
    rows = []
    for d in range(n_days):
        for i in range(per_day):
            rows.append((D(2014, 12, 1 + d), rng.randrange(50), i, int(rng.random() < 0.1)))
    return spark.createDataFrame(rows, "label_day date, user_id bigint, item_id bigint, label int")


def test_negative_draw_is_exact_and_repeatable(spark):
    feats = _labelled(spark)
    windows = sampling.eligible_windows(feats)
    quotas = sampling.negative_quota(windows, sampling.QuotaTiers(3, 2, 1.5))
    want = {r["label_day"]: r["quota"] for r in quotas.collect()}
    drawn = sampling.sample_negatives(feats, quotas, 42)
    counts = {r["label_day"]: r["count"] for r in drawn.groupBy("label_day").count().collect()}
    assert counts == want
    assert drawn.where(F.col("label") != 0).count() == 0
    assert drawn.dropDuplicates(["label_day", "user_id", "item_id"]).count() == drawn.count()
    again = sampling.sample_negatives(feats.repartition(13).sortWithinPartitions(F.rand(3)), quotas, 42)
    assert sorted(drawn.collect()) == sorted(again.collect())
    other_seed = sampling.sample_negatives(feats, quotas, 7)
    assert sorted(drawn.collect()) != sorted(other_seed.collect())


def test_draw_takes_every_negative_when_the_quota_allows(spark):
    feats = _labelled(spark, n_days=1, per_day=60, seed=3)
    quotas = spark.createDataFrame([(D(2014, 12, 1), 10**6, 52)], "label_day date, quota bigint, neg_cnt bigint")
    drawn = sampling.sample_negatives(feats, quotas, 42)
    assert drawn.count() == feats.where(F.col("label") == 0).count()


def test_draw_is_exact_where_too_few_small_keys_are_found(spark):
    feats = _labelled(spark, n_days=1, per_day=600, seed=3)
    quotas = spark.createDataFrame([(D(2014, 12, 1), 200, 10**6)], "label_day date, quota bigint, neg_cnt bigint")
    drawn = sampling.sample_negatives(feats, quotas, 42).select("item_id").collect()
    keyed = feats.where("label = 0").select("item_id", F.md5(F.concat_ws(":", F.lit("42:negatives"), *sampling.KEY)).alias("key"))
    assert sorted(drawn) == sorted(keyed.orderBy("key").limit(200).select("item_id").collect())


def test_positions_are_a_permutation(spark):
    feats = _labelled(spark)
    ordered = sampling.shuffle_rows(feats, 42)
    for day, rows in _by_day(ordered.collect()).items():
        assert sorted(r["position"] for r in rows) == list(range(len(rows)))
    again = sampling.shuffle_rows(feats.repartition(5), 42)
    assert sorted(ordered.collect()) == sorted(again.collect())


def test_class_weights_balance_the_classes(spark):
    weighted = sampling.class_weights(_labelled(spark)).collect()
    for day, rows in _by_day(weighted).items():
        total = sum(r["weight"] for r in rows)
        pos = sum(r["weight"] for r in rows if r["label"] == 1)
        assert math.isclose(pos, total / 2) and math.isclose(total, len(rows))


def _by_day(rows):
    out = {}
    for r in rows:
        out.setdefault(r["label_day"], []).append(r)
    return out


# Made-up logs: a few users and items over five days, any behaviour code, duplicates allowed.
EVENTS = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(1, 3),
        st.sampled_from([1, 2, 3, 4, 4, 0, 9]),
        st.integers(0, 4),
        st.integers(0, 23),
    ),
    min_size=1,
    max_size=40,
)


def _brute_force_features(events, window_days=2):
    """Per label day and pair, the window's counts and label, by direct enumeration."""
    base = D(2014, 12, 10)
    dates = [base + dt.timedelta(days=d) for _, _, _, d, _ in events]
    lo, hi = min(dates), max(dates)
    out = {}
    day = lo + dt.timedelta(days=window_days)
    while day <= hi:
        for u, i, code, d, h in events:
            date = base + dt.timedelta(days=d)
            if day - dt.timedelta(days=window_days) <= date <= day - dt.timedelta(days=1):
                row = out.setdefault((day, u, i), {"counts": [0, 0, 0, 0], "last": [0, 0, 0], "label": 0, "latest": None})
                if 1 <= code <= 4:
                    row["counts"][code - 1] += 1
                if date == day - dt.timedelta(days=1) and code in (1, 3, 4):
                    row["last"][{1: 0, 3: 1, 4: 2}[code]] += 1
                ts = dt.datetime.combine(date, dt.time(h))
                row["latest"] = ts if row["latest"] is None else max(row["latest"], ts)
        for u, i, code, d, h in events:
            if code == 4 and base + dt.timedelta(days=d) == day and (day, u, i) in out:
                out[(day, u, i)]["label"] = 1
        day += dt.timedelta(days=1)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(EVENTS)
def test_one_pass_features_equal_brute_force(spark, events):
    rows = [(u, i, c, f"2014-12-{10 + d:02d} {h:02d}") for u, i, c, d, h in events]
    log = spark.createDataFrame(rows, "user_id bigint, item_id bigint, behavior_type int, time string")
    parsed = clean.parsed_log(log)
    catalog = spark.createDataFrame([(1, 5)], "item_id bigint, item_category bigint")
    lo, hi = clean.log_bounds(parsed)
    got = features.training_features(parsed, catalog, lo, hi).collect()
    want = _brute_force_features(events)
    assert len(got) == len(want)
    for r in got:
        w = want[(r["label_day"], r["user_id"], r["item_id"])]
        assert [r["view_cnt"], r["fav_cnt"], r["cart_cnt"], r["buy_cnt"]] == w["counts"]
        assert [r["last_day_view_cnt"], r["last_day_cart_cnt"], r["last_day_buy_cnt"]] == w["last"]
        assert r["label"] == w["label"] and r["last_time"] == w["latest"]
        assert r["item_category"] == (5 if r["item_id"] == 1 else -1)
        assert 0 < r["hours_to_pred"] <= 48
