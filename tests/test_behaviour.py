"""Small cases of the behaviour jobs: ties, hot accounts, empty logs and estimates against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from helpers import rows_of
from nextbuy.operators import journeys, trends, window_study
from nextbuy.operators.selection import compare_pairs
from nextbuy.plans.inputs import published

START = dt.datetime(2014, 12, 10)


def hour(h):
    return START + dt.timedelta(hours=h)


def log(spark, rows):
    """Made-up actions (user, item, code, hours after the start) as clean log rows."""
    full = [(u, i, c, hour(h), hour(h).date(), 7) for u, i, c, h in rows]
    schema = "user_id bigint, item_id bigint, behavior_type int, time timestamp_ntz, date date, item_category bigint"
    return spark.createDataFrame(full, schema).repartition(3)


def test_last_touch_takes_the_highest_code_of_the_latest_hour(spark):
    rows = [(1, 5, 1, 8), (1, 5, 3, 10), (1, 5, 1, 10), (1, 5, 4, 13), (1, 5, 4, 13), (1, 5, 2, 14), (1, 6, 4, 2), (1, 6, 9, 1), (2, 5, 4, 13), (2, 5, 2, 13)]
    got = sorted(rows_of(journeys.last_touch(log(spark, rows))), key=str)
    credited = (1, 5, hour(13), 3, hour(10), 3)
    assert got == sorted([credited, credited, (1, 6, hour(2), None, None, None), (2, 5, hour(13), 2, hour(13), 0)], key=str)


def test_a_journey_starts_after_the_purchase_before(spark):
    got = rows_of(journeys.purchase_journeys(log(spark, [(1, 5, 1, 8), (1, 5, 4, 10), (1, 5, 3, 11), (1, 5, 4, 12), (1, 5, 4, 12), (1, 5, 1, 13), (2, 5, 3, 1), (2, 5, 1, 4), (2, 5, 4, 4)])))
    assert sorted(got, key=str) == sorted([
        (1, 5, hour(10), hour(8), None, None, None, 2), (1, 5, hour(12), None, hour(11), None, 1, None),
        (2, 5, hour(4), hour(4), hour(1), -3, 3, 0),
    ], key=str)


def test_carts_wait_until_the_second_day_after_theirs(spark):
    rows = [(1, 5, 3, 9), (1, 5, 4, 71), (2, 5, 3, 9), (2, 5, 4, 72), (3, 5, 4, 8), (3, 5, 3, 9), (3, 5, 3, 50), (4, 5, 3, 9), (4, 5, 4, 9), (1, 6, 1, 80)]
    got = rows_of(journeys.abandoned_carts(log(spark, rows), hour(80).date()))
    assert sorted(got) == [(2, 5, hour(9), False), (3, 5, hour(9), False), (3, 5, hour(50), True)]


def test_visits_end_with_an_hour_of_rest(spark):
    got = rows_of(journeys.visits(log(spark, [(1, 5, 1, 9), (1, 6, 1, 10), (1, 5, 3, 10), (1, 5, 8, 11), (1, 5, 4, 13), (2, 5, 1, 23), (2, 5, 1, 24)])))
    assert sorted(got) == [(1, hour(9), hour(11), 4, 2, 1, 0), (1, hour(13), hour(13), 1, 1, 0, 1), (2, hour(23), hour(24), 2, 1, 0, 0)]


def test_a_subtotal_counts_a_pair_once_and_null_categories_stay_apart(spark):
    rows = log(spark, [(1, 5, 1, 1), (1, 5, 4, 30), (2, 5, 9, 1)]).withColumn("item_category", F.when(F.col("user_id") == 1, 7))
    got = {r[:3]: r[3:] for r in rows_of(trends.purchase_funnel(rows))}
    first, second = hour(1).date(), hour(30).date()
    assert got == {
        ("day_category", first, 7): (1, 0, 0, 0, 0.0), ("day_category", second, 7): (0, 0, 0, 1, None), ("day_category", first, None): (0, 0, 0, 0, None),
        ("day", first, None): (1, 0, 0, 0, 0.0), ("day", second, None): (0, 0, 0, 1, None),
        ("category", None, 7): (1, 0, 0, 1, 1.0), ("category", None, None): (0, 0, 0, 0, None), ("all", None, None): (1, 0, 0, 1, 1.0),
    }


def test_trends_count_days_without_rows_and_break_ties(spark):
    rows = [(1, item, 1, 24 * day) for item, day, many in ((1, 0, 3), (1, 8, 2), (2, 8, 2), (3, 8, 2), (3, 9, 1), (3, 1, 1), (4, 0, 5)) for _ in range(many)]
    got = rows_of(trends.trending_items(log(spark, rows), hour(0).date(), hour(24 * 15).date(), top=2))
    day = lambda n: hour(24 * n).date()
    assert sorted(got) == [
        (day(13), 7, 1, 3, 3, 1, 2), (day(13), 7, 2, 2, 2, 0, 2), (day(14), 7, 1, 3, 3, 1, 2), (day(14), 7, 2, 1, 2, 0, 2),
    ]


def test_large_audiences_of_past_ranges(spark):
    rows = spark.range(60000).selectExpr("1L AS item_id", "id % 40000 AS user_id", "date_add(DATE'2014-12-01', int(id DIV 20000)) AS date")
    sketches = trends.audience_sketches(rows.unionAll(rows))
    day = lambda n: dt.date(2014, 12, n)
    for first, last, exact in ((1, 1, 20000), (1, 2, 40000), (2, 3, 40000), (1, 3, 40000)):
        (row,) = trends.audience(sketches, day(first), day(last)).collect()
        assert abs(row["user_cnt"] - exact) < 0.05 * exact


def test_a_pair_keeps_its_actions_by_age(spark):
    rows = log(spark, [(1, 5, 1, 24 * d) for d in range(9)] + [(1, 5, 4, 24 * 8)])
    pairs = window_study.activity_by_age(rows, hour(24 * 7).date(), hour(24 * 8).date())
    assert sorted(rows_of(pairs.select("label_day", "view", "age", "bought"))) == [(hour(24 * 7).date(), (1,) * 7, 1, False), (hour(24 * 8).date(), (1,) * 7, 1, True)]


def test_selections_are_compared_with_missing_ids(spark):
    one, two = ([(1, 5), (1, 5), (None, 5), (2, None)], [(1, 5), (None, 5), (3, 5)])
    sides = {name: spark.createDataFrame(rows, "user_id bigint, item_id bigint") for name, rows in (("final", one), ("variant", two))}
    got = {tuple(r)[:2]: r["found_in"] for r in compare_pairs(sides).collect()}
    assert got == {(1, 5): "both", (None, 5): "both", (2, None): "final", (3, 5): "variant"}
    same = compare_pairs({"final": sides["final"], "variant": sides["final"]})
    assert {r["found_in"] for r in same.collect()} == {"both"} and same.count() == 3


def test_trends_count_each_item_in_the_task_that_ranks_it(spark):
    rows = log(spark, [(u, 1, 1, 24 * 13) for u in range(3)])
    got = trends.trending_items(rows, hour(0).date(), hour(24 * 13).date(), tasks=5)
    assert rows_of(got) == [(hour(24 * 13).date(), 7, 1, 1, 3, 0, 3)]


def test_the_funnel_shuffles_pairs_once(spark, capsys):
    trends.purchase_funnel(log(spark, [(1, 5, 1, 1)]), tasks=5).explain()
    assert capsys.readouterr().out.count("hashpartitioning(user_id") == 1


def test_pairs_that_did_the_same_all_count(spark):
    rows = log(spark, [(u, 5, code, 24 * day) for u in range(4) for code, day in ((3, 5), (4, 7))] + [(9, 5, 1, 0)])
    got = sorted(rows_of(window_study.compare_window_lengths(rows, hour(0).date(), hour(24 * 7).date(), tasks=5)))
    assert [r[:5] for r in got] == [(1, 0, 4, 0, 0.0)] + [(w, 4, 4, 4, 1.0) for w in range(2, 7)] + [(7, 5, 4, 4, 0.8 + 0.2)]
