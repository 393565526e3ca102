"""Shape of the physical plans: one shuffle for all windows, small sides broadcast, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from nextbuy import session
from nextbuy.plans import candidates, recommend, training, tuning, windows
from nextbuy.plans.inputs import Inputs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_all_windows_take_one_shuffle_of_the_log(spark):
    text = plan(windows.window_pair_features(spark, data_dir("sf0.001")))
    assert text.count("hashpartitioning(user_id") == 1 and "hashpartitioning(label_day" not in text
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,behavior_type:int,time:string>" in text


def test_one_pass_serves_training_and_prediction(spark):
    inputs = Inputs(spark, data_dir("sf0.001"), keep=True)
    for df in (inputs.training, inputs.prediction):
        assert "InMemoryTableScan" in plan(df)
    inputs.release()


@pytest.mark.parametrize(
    "job",
    [
        windows.daily_pair_activity,
        windows.window_pair_features,
        candidates.last_day_cart_targets,
        tuning.threshold_sweep,
    ],
)
def test_no_python_in_the_hot_path(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("job", [training.sample_negatives, training.shuffle_training_rows, windows.daily_pair_activity])
def test_no_single_partition_step(spark, job):
    assert "SinglePartition" not in plan(job(spark, data_dir("sf0.001")))


def test_negatives_are_hashed_once(spark):
    """The drawn rows come from a stored table, so reading them hashes no row again."""
    text = plan(training.sample_negatives(spark, data_dir("sf0.001")))
    assert "md5" not in text and "InMemoryTableScan" not in text


def test_few_day_jobs_push_a_time_range_to_the_scan(spark):
    for job in (windows.prediction_window_features, windows.build_window_features, windows.window_slice):
        text = plan(job(spark, data_dir("sf0.001")))
        assert "GreaterThanOrEqual(time," in text and "LessThanOrEqual(time," in text


def test_a_longer_log_gets_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    inputs = Inputs(spark, data_dir("sf0.001"))
    assert inputs.tasks == max(spark.sparkContext.defaultParallelism, -(-inputs.log.count() // 100))
    assert f", {inputs.tasks}), REPARTITION_BY_NUM" in plan(inputs.training)


def test_the_holdout_run_drops_no_kept_table_of_its_own(spark, monkeypatch):
    made = []
    monkeypatch.setattr(recommend, "Inputs", lambda *args, keep=False, **more: made.append(keep) or Inputs(*args, keep=keep, **more))
    recommend.holdout_next_day_f1(spark, data_dir("sf0.001"))
    assert made == [False, True]  # new inputs refresh the tables, so none may follow those that keep theirs
