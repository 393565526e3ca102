"""Visits and closed days from streams whose rows arrive out of order, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from nextbuy.plans import windows
from nextbuy.plans.inputs import published
from nextbuy.streaming import closed_days, visit_streams
from nextbuy.streaming.log_streams import LOG_SCHEMA, read_log_stream, read_or_empty, run_until_caught_up

START = dt.datetime(2014, 12, 1)


def land(spark, folder, name, rows):
    """Write one arriving file; ``rows`` are (user, item, code, hours after the start) or whole log rows."""
    full = [(r[0], r[1], r[2], None, 7, (START + dt.timedelta(hours=r[3])).strftime("%Y-%m-%d %H")) if len(r) == 4 else r for r in rows]
    spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"behavior_log_{name}.parquet"))


def feed(spark, folder, start):
    stream = read_log_stream(spark, folder, files_per_batch=1)
    run_until_caught_up(start(stream))


def test_late_rows_extend_open_and_join_visits(spark, scratch):
    output = os.path.join(scratch, "out")
    current = lambda: {tuple(r)[:2]: tuple(r)[2:] for r in visit_streams.current(visit_streams.read_changes(spark, output)).collect()}
    hour = lambda h: START + dt.timedelta(hours=h)
    steps = [
        ([(1, 5, 1, 9), (1, 5, 3, 11), (2, 5, 1, 10)], {(1, hour(9)): (hour(9), 1, 1, 0, 0), (1, hour(11)): (hour(11), 1, 1, 1, 0), (2, hour(10)): (hour(10), 1, 1, 0, 0)}),
        ([(1, 6, 4, 10)], {(1, hour(9)): (hour(11), 3, 2, 1, 1), (2, hour(10)): (hour(10), 1, 1, 0, 0)}),
        ([(1, 5, 9, 8), (1, 5, 1, 30), (2, 5, 1, 12)], {(1, hour(8)): (hour(11), 4, 2, 1, 1), (1, hour(30)): (hour(30), 1, 1, 0, 0), (2, hour(10)): (hour(10), 1, 1, 0, 0), (2, hour(12)): (hour(12), 1, 1, 0, 0)}),
        ([(1, 9, 1, h) for h in range(12, 30)], {(1, hour(8)): (hour(30), 23, 3, 1, 1), (2, hour(10)): (hour(10), 1, 1, 0, 0), (2, hour(12)): (hour(12), 1, 1, 0, 0)}),
    ]
    for k, (rows, want) in enumerate(steps):
        land(spark, scratch, k, rows)
        feed(spark, scratch, lambda s: visit_streams.visits_stream(spark, s, output))
        assert current() == want


def test_days_close_after_their_wait_and_only_once(spark, scratch):
    output = os.path.join(scratch, "out")
    published_dates = lambda: [str(r[0]) for r in read_or_empty(spark, f"{output}/published", closed_days.DAY_COUNTS).select("date").orderBy("date").collect()]
    state = lambda batch: {str(r["date"]) for r in spark.read.parquet(f"{output}/open/{batch % 2}").collect()}
    arrivals = [
        ([(1, 5, 1, 3), (1, 5, 1, 24 + 3)], [], {"2014-12-01", "2014-12-02"}),
        ([(1, 5, 1, 95)], [], {"2014-12-01", "2014-12-02", "2014-12-04"}),  # 71 hours past the first day
        ([(1, 5, 3, 4), (2, 5, 1, 96)], ["2014-12-01"], {"2014-12-02", "2014-12-04", "2014-12-05"}),
        ([(1, 5, 4, 5), (1, 5, 1, 24 + 9)], ["2014-12-01"], {"2014-12-02", "2014-12-04", "2014-12-05"}),
    ]
    for k, (rows, done, open_days) in enumerate(arrivals):
        land(spark, scratch, k, rows)
        feed(spark, scratch, lambda s: closed_days.closed_days_stream(spark, s, output))
        assert published_dates() == done and state(k) == open_days
    closed_days.close_open_days(spark, output)
    closed_days.close_open_days(spark, output)
    land(spark, scratch, 9, [(1, 5, 1, 24 + 9)])
    feed(spark, scratch, lambda s: closed_days.closed_days_stream(spark, s, output))
    got = {(str(r["date"]), r["user_id"]): tuple(r)[3:] for r in closed_days.read_closed_days(spark, output).collect()}
    assert got == {
        ("2014-12-01", 1): (1, 0, 1, 1, 0, 1), ("2014-12-02", 1): (3, 0, 0, 0, 0, 1),
        ("2014-12-04", 1): (1, 0, 0, 0, 0, 0), ("2014-12-05", 2): (1, 0, 0, 0, 0, 0),
    }
