"""The purchase model: boosted trees for every window at once, fitted on counted inputs.

Many pairs have the same ten inputs. Spark counts the rows of each distinct combination with a partial
aggregate before the shuffle, so a model sees every training row with its exact inputs, while its
task gets only the distinct ones.

All windows are fitted by one Spark job, one task per window. A lost task is fitted again and
gives the same trees. Rows are scored in all partitions, with the trees sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from nextbuy.config import TreeSettings
from nextbuy.operators import boosting
from nextbuy.operators.features import MODEL_INPUTS

# Windows are few but costly. They are dealt over this many tasks by date, so each of up to 64 days has its own.
TASKS = 64

TREES = (
    "label_day date, tree int, input array<int>, threshold array<double>, left array<int>, right array<int>, "
    "value array<double>, rows array<bigint>, log_loss double"
)


def feature_vectors(features: DataFrame) -> DataFrame:
    """The ten model inputs of each labelled row as an array of doubles, in fixed order."""
    return features.select(
        "label_day",
        "user_id",
        "item_id",
        "label",
        F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS]).alias("features"),
    )


def cells(features: DataFrame, *keys: str) -> DataFrame:
    """Rows (``rows``) of every distinct (keys, model inputs)."""
    return features.groupBy(*keys, *MODEL_INPUTS).agg(F.count("*").alias("rows"))


def fit_windows(train: DataFrame, settings: TreeSettings) -> DataFrame:
    """The trees of one model per label day of ``train``, in the columns of :data:`TREES`.

    Tree 0 is constant, so that a window too small to split has a model too.
    """

    def fit(window: pd.DataFrame) -> pd.DataFrame:
        window = window.sort_values(["label", *MODEL_INPUTS])  # the same trees whatever order the rows came in
        rows = window["rows"].to_numpy(float)
        inputs = window[MODEL_INPUTS].to_numpy(float)
        trees = boosting.boost(inputs, rows * window["label"].to_numpy(), rows, settings)
        return pd.DataFrame(
            [(window["label_day"].iloc[0], i, *tree, loss) for i, (tree, loss) in enumerate(trees)],
            columns=[c.split()[0] for c in TREES.split(", ")],
        )

    task = F.pmod(F.unix_date("label_day"), F.lit(TASKS))
    counted = cells(train, "label_day", "label").withColumn("task", task).repartitionById(TASKS, "task")
    return counted.groupBy("task", "label_day").applyInPandas(fit, TREES)


def _packed(trees: DataFrame) -> dict:
    """Per label day its trees in order: where each starts, and the nodes of all end to end."""
    parts = ["input", "threshold", "left", "right", "value"]
    table = trees.select("label_day", "tree", *parts).toArrow().sort_by([("label_day", "ascending"), ("tree", "ascending")]).combine_chunks()
    days, models = np.array(table["label_day"].to_pylist(), object), {}
    for day in set(days):
        (of_day,) = np.nonzero(days == day)
        rows = table.slice(int(of_day[0]), len(of_day))
        sizes = rows["input"].combine_chunks().value_lengths().to_numpy()
        models[day] = (np.append(0, np.cumsum(sizes)), [rows[c].combine_chunks().flatten().to_numpy() for c in parts])
    return models


def _score(models):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            days = np.array(batch["model_day"].to_pylist(), object)
            inputs = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in MODEL_INPUTS])
            scores = np.full(len(days), np.nan)
            for day in set(days) & set(models.value):
                starts, nodes = models.value[day]
                (own,) = np.nonzero(days == day)
                distinct, which = np.unique(inputs[own], axis=0, return_inverse=True)
                trees = ([part[a:b] for part in nodes] for a, b in zip(starts[:-1], starts[1:]))
                scores[own] = (1 / (1 + np.exp(-boosting.margins(distinct, trees))))[which.ravel()]
            scored = pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])
            yield scored.filter(pa.array(~np.isnan(scores)))

    return score


def score_rows(trees: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``score``, the probability of a purchase, to feature rows by the model of their ``model_day``.

    Rows of a day without a model are left out. Rows with like inputs are brought together first, so
    that each distinct input is scored about once. Ranges go on to the other columns, which spreads the rows of
    very common inputs over several tasks.
    """
    spark = features.sparkSession
    tasks = max(TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    models = spark.sparkContext.broadcast(_packed(trees))
    schema = StructType([*features.schema.fields, StructField("score", DoubleType())])
    others = [c for c in features.columns if c not in ("model_day", *MODEL_INPUTS)]
    return features.repartitionByRange(tasks, "model_day", *MODEL_INPUTS, *others).mapInArrow(_score(models), schema)
