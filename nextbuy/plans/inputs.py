"""The inputs of a job over one folder of tables, built once and shared by its stages."""

from __future__ import annotations

import copy
import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.config import FINAL, Preset
from nextbuy.operators import clean, features
from nextbuy.session import reuse, tasks_for
from nextbuy.sources.tables import load_items, load_log, load_scores


def published(df: DataFrame) -> DataFrame:
    """Show identifier columns as decimal text, leaving the others unchanged."""
    cols = [F.col(c).cast("string").alias(c) if c in ("user_id", "item_id") else F.col(c) for c in df.columns]
    return df.select(*cols)


class Inputs:
    """Tables of one folder (``behavior_log``, ``target_items``, ``score_file``) and what derives from them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        preset: Preset = FINAL,
        keep: bool = False,
        before: dt.date | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.preset = preset
        self.keep = keep
        self.before = before
        # Tables that an earlier job of the session kept are rebuilt if their files have changed.
        spark.catalog.refreshByPath(folder)

    @cached_property
    def log(self) -> DataFrame:
        return load_log(self.spark, self.folder)

    @cached_property
    def tasks(self) -> int:
        """Tasks for steps that gather the log's rows by key (the count reads no column)."""
        return tasks_for(self.spark, self.log.count())

    @cached_property
    def items(self) -> DataFrame:
        return load_items(self.spark, self.folder)

    @cached_property
    def scores(self) -> DataFrame:
        return load_scores(self.spark, self.folder)

    @cached_property
    def catalog(self) -> DataFrame:
        return clean.target_catalog(self.items)

    @cached_property
    def parsed(self) -> DataFrame:
        """Readable log rows with time and date, ids in their stored type, no category.

        With ``before``, only the rows dated before that day: the log as it stood then.
        """
        parsed = clean.parsed_log(self.log)
        return parsed if self.before is None else parsed.where(F.col("date") < F.lit(self.before))

    def parsed_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """Readable rows dated ``first`` to ``last``, read without scanning other days' row groups."""
        parsed = clean.parsed_log(self.log, first, last)
        return parsed if self.before is None else parsed.where(F.col("date") < F.lit(self.before))

    @cached_property
    def clean(self) -> DataFrame:
        return clean.attach_category(self.parsed, self.catalog).select(
            "user_id", "item_id", "behavior_type", "time", "date", "item_category"
        )

    @cached_property
    def windows(self) -> DataFrame:
        """Features of every label day with window rows, built in one pass and kept."""
        return reuse(features.all_window_features(
            self.parsed, self.catalog, self.preset.window_days, self.preset.weights, self.tasks
        ))

    @cached_property
    def bounds(self) -> tuple[dt.date, dt.date]:
        if self.keep:
            row = features.bounds_from_windows(self.windows, self.preset.window_days).first()
            lo, hi = row["min_date"], row["max_date"]
        else:
            lo, hi = clean.log_bounds(self.parsed)
        if lo is None:
            raise ValueError("the clean behaviour log is empty")
        return lo, hi

    @property
    def min_date(self) -> dt.date:
        return self.bounds[0]

    @property
    def max_date(self) -> dt.date:
        return self.bounds[1]

    @cached_property
    def training(self) -> DataFrame:
        """Labelled features of every training label day.

        A job that reads them several times (``keep``) takes them, the prediction window and the
        date range from one kept pass over the log; a single read builds just these days.
        """
        if self.keep:
            first = self.min_date + dt.timedelta(days=self.preset.window_days)
            return self.windows.where(F.col("label_day").between(F.lit(first), F.lit(self.max_date)))
        return features.training_features(
            self.parsed, self.catalog, self.min_date, self.max_date, self.preset.window_days, self.preset.weights,
            self.tasks,
        )

    @cached_property
    def prediction(self) -> DataFrame:
        """Unlabelled features of the day after the log ends."""
        if self.keep:
            day = self.max_date + dt.timedelta(days=1)
            return self.windows.where(F.col("label_day") == F.lit(day)).drop("label")
        first = self.max_date - dt.timedelta(days=self.preset.window_days - 1)
        return features.prediction_features(
            self.parsed_between(first, self.max_date), self.catalog, self.max_date, self.preset.window_days,
            self.preset.weights,
        )

    @cached_property
    def training_windows(self) -> DataFrame:
        """Training features limited to the preset's first window start."""
        return features.windows_from(
            self.training, self.min_date, self.preset.earliest_start, self.preset.window_days
        )

    def under(self, preset: Preset) -> Inputs:
        """These inputs, with their kept tables, under another preset that has the same windows."""
        if (preset.window_days, preset.weights) != (self.preset.window_days, self.preset.weights):
            raise ValueError("the presets build different windows")
        other = copy.copy(self)
        other.preset = preset
        for chosen in ("training_windows", "candidates"):
            other.__dict__.pop(chosen, None)
        return other

    def release(self) -> None:
        """Drop the kept tables once a job's results no longer depend on them."""
        if "windows" in self.__dict__:
            self.windows.unpersist()

    @cached_property
    def candidates(self) -> DataFrame:
        return features.filter_candidates(self.prediction, self.preset.candidate_rule)
