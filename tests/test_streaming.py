"""Streaming jobs fed the log in arrival order, one file per micro-batch, stopped and resumed.

The log is cut into consecutive slices in its stored (arrival) order; late rows in later slices
update earlier days. After every slice has been processed, in two separate runs sharing one
checkpoint, each job's table must equal its batch counterpart over the whole log.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import assert_same_rows, rows_of
from nextbuy.plans import candidates, windows
from nextbuy.plans.inputs import published
from nextbuy.sources.tables import load_items
from nextbuy.streaming import log_streams as ls

SLICES = 4


@pytest.fixture()
def arrival(tmp_path):
    """A fresh landing folder holding the target items, the log slices still to arrive, the source."""
    source = data_dir("sf0.001")
    folder = tmp_path / "arrivals"
    folder.mkdir()
    shutil.copy(os.path.join(source, "target_items.parquet"), folder / "target_items.parquet")
    log = pq.read_table(os.path.join(source, "behavior_log.parquet"))
    step = -(-log.num_rows // SLICES)
    slices = [log.slice(i * step, step) for i in range(SLICES)]
    return str(folder), slices, source


def _feed(folder, slices, upto):
    for i in range(upto):
        path = os.path.join(folder, f"behavior_log_{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(slices[i], path)


def _run_twice(spark, arrival, output, start):
    """Process the first slices, stop, add the rest, resume from the saved progress."""
    folder, slices, _ = arrival
    for upto in (SLICES // 2, SLICES):
        _feed(folder, slices, upto)
        stream = ls.read_log_stream(spark, folder, files_per_batch=1)
        ls.run_until_caught_up(start(stream, output))


def test_daily_pair_activity(spark, arrival, scratch):
    _run_twice(spark, arrival, scratch, lambda s, out: ls.daily_activity_stream(spark, s, out))
    got = published(ls.read_daily_table(spark, scratch))
    assert_same_rows(rows_of(got), rows_of(windows.daily_pair_activity(spark, arrival[2]).select(*got.columns)))


def test_purchase_pairs(spark, arrival, scratch):
    _run_twice(spark, arrival, scratch, lambda s, out: ls.purchase_pairs_stream(spark, s, out))
    got = spark.read.parquet(os.path.join(scratch, "pairs"))
    assert_same_rows(rows_of(got), rows_of(windows.daily_purchase_pairs(spark, arrival[2])))


def test_last_day_cart_targets(spark, arrival, scratch):
    folder = arrival[0]
    _run_twice(spark, arrival, scratch, lambda s, out: ls.cart_targets_stream(spark, s, load_items(spark, folder), out))
    got = published(spark.read.parquet(os.path.join(scratch, "listing")))
    assert_same_rows(rows_of(got), rows_of(candidates.last_day_cart_targets(spark, arrival[2])))


def test_window_features(spark, arrival, scratch):
    folder = arrival[0]
    _run_twice(spark, arrival, scratch,
               lambda s, out: ls.window_features_stream(spark, s, load_items(spark, folder), out))
    got = ls.read_window_features(spark, scratch)
    training = windows.window_pair_features(spark, arrival[2])
    prediction = windows.prediction_window_features(spark, arrival[2]).selectExpr("*", "cast(null as int) as label")
    assert_same_rows(rows_of(got), rows_of(training.unionByName(prediction)))


def test_daily_counts_live_in_their_table_alone(spark, arrival, scratch):
    _run_twice(spark, arrival, scratch, lambda s, out: ls.daily_activity_stream(spark, s, out))
    assert os.path.isdir(os.path.join(scratch, "_progress", "offsets"))
    assert not os.path.exists(os.path.join(scratch, "_progress", "state"))


def test_files_do_not_multiply_with_the_days(spark, arrival, scratch):
    folder = arrival[0]
    _feed(folder, arrival[1], 1)
    stream = ls.read_log_stream(spark, folder)
    ls.run_until_caught_up(ls.window_features_stream(spark, stream, load_items(spark, folder), scratch))
    tasks = spark.sparkContext.defaultParallelism
    for table in ("daily", "features"):
        files = [f for _, _, names in os.walk(os.path.join(scratch, table)) for f in names if f.endswith(".parquet")]
        assert 0 < len(files) <= tasks
