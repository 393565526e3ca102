"""Jobs on logs stored as part files, and on logs that change within a session."""

from __future__ import annotations

import glob
import os

import pytest
from conftest import data_dir
from nextbuy.plans.tuning import window_best_thresholds
from nextbuy.streaming.log_streams import streaming_hourly_counts


def copy_tables(spark, folder, part=None):
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "behavior_log.parquet"))
    log = log if part is None else log.where(part)
    log.repartition(4).write.mode("overwrite").parquet(os.path.join(folder, "behavior_log.parquet"))
    items = spark.read.parquet(os.path.join(data_dir("sf0.001"), "target_items.parquet"))
    items.write.mode("overwrite").parquet(os.path.join(folder, "target_items.parquet"))


def test_stream_without_a_log_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streaming_hourly_counts(spark, scratch)


def test_replaced_log_gives_new_results(spark, scratch):
    copy_tables(spark, scratch)
    before = window_best_thresholds(spark, scratch).count()
    copy_tables(spark, scratch, "time < '2014-12-01'")
    assert window_best_thresholds(spark, scratch).count() < before
