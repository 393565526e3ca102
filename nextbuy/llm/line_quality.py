"""Score documents by the quality of their lines with a linear-chain conditional random field.

Every line is good or bad, judged on its own make-up, its neighbours' and how the labels of
neighbouring lines go together. A document's quality is the mean chance of its lines to be good,
weighted by their length. Only documents are labelled, so lines start with the label of their
document, and good lines of bad documents are relabelled as the model learns to tell them; the
worst line of a bad document stays bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from nextbuy.llm.tables import free_name, read_table
from nextbuy.llm.words import Words, non_space, text_blocks

SAMPLE = 4000
THRESHOLD = 0.7
PASSES = 3
STEPS = 150
KINDS = ("space", "lower", "upper", "digit", "stop", "other", "wide")
OWN = len(KINDS) + 6


def byte_kinds() -> np.ndarray:
    """The kind of each byte, as a place in ``KINDS``; bytes of non-ASCII characters are wide."""
    def kind(b: int) -> str:
        c = chr(b)
        if b >= 128:
            return "wide"
        if c.islower():
            return "lower"
        if c.isupper():
            return "upper"
        return "digit" if c.isdigit() else "space" if c.isspace() else "stop" if c in ".,;:'\"()-?" else "other"

    return np.array([KINDS.index(kind(b)) for b in range(256)], np.uint8)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per non-empty line of each text: its features and its length; and each text's first line."""
    keep = np.ones(256, bool)
    keep[0x0A] = False
    lines = Words(data, offsets, keep)
    if not len(lines.starts):
        return np.empty((0, 3 * OWN)), np.empty(0), lines.text_at
    length = (lines.ends - lines.starts).astype(float)
    kinds = byte_kinds()[data]
    counts = np.stack([np.add.reduceat(kinds == k, lines.starts, dtype=np.int64) for k in range(len(KINDS))], axis=1).astype(float)
    counts[:, 0] -= np.diff(np.append(lines.starts, len(data))) - length  # the line break behind it
    text = np.repeat(np.arange(len(offsets) - 1), lines.counts())
    _, same, times = np.unique(lines.hashes() + text.astype(np.uint64), return_inverse=True, return_counts=True)
    words = Words(data, offsets, non_space())
    word = words.hashes()
    again = np.append(False, word[1:] == word[:-1]) if len(word) else np.empty(0, bool)
    again = np.bincount(np.searchsorted(lines.starts, words.starts, "right") - 1, again, len(length)) / (counts[:, 0] + 1)
    own = np.column_stack([
        counts / length[:, None], np.log(length) / 5, np.minimum(length / (counts[:, 0] + 1), 20) / 10,
        times[same] > 1, counts[:, 2] > counts[:, 1],
        again, counts[:, 5] > length / 50,
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    inner = text[1:] == text[:-1]
    before[1:][inner], after[:-1][inner] = own[:-1][inner], own[1:][inner]
    return np.column_stack([own, before, after]), length, lines.text_at


@dataclass
class LineModel:
    weights: np.ndarray  # of the features, the last one constant, for a good line
    links: np.ndarray  # of (label, next label), 0 bad and 1 good
    scale: np.ndarray  # turns the mean chance of good lines into a document's score

    def chances(self, features: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each line's chance to be good, and the mean count of each link."""
        lean = np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)
        own = np.column_stack([np.exp(-lean / 2), np.exp(lean / 2)])
        step = np.exp(self.links)
        many = np.diff(text_at)
        longest_first = np.argsort(-many, kind="stable")
        begins, many = text_at[:-1][longest_first], many[longest_first]
        ahead, behind = np.ones_like(own), np.ones_like(own)
        active = [int(np.searchsorted(-many, -t, "left")) for t in range(int(many.max(initial=0)))]  # texts with over t lines
        for t, n in enumerate(active):
            at = begins[:n] + t
            now = own[at] * (ahead[at - 1] @ step if t else 1)
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = begins[: active[t]] + t
            now = (own[at] * behind[at]) @ step.T
            behind[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * behind
        follows = np.ones(len(own), bool)
        follows[text_at[:-1][np.diff(text_at) > 0]] = False
        at = np.flatnonzero(follows)
        pairs = ahead[at - 1][:, :, None] * step * (own[at] * behind[at])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)

    def scores(self, features: np.ndarray, length: np.ndarray, text_at: np.ndarray) -> np.ndarray:
        """A document's chance to be good; 0 for texts without any line."""
        good = mean_by_text(self.chances(features, text_at)[0], length, text_at)
        return np.where(np.diff(text_at) > 0, sigmoid(self.scale[0] * good + self.scale[1]), 0.0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def mean_by_text(values: np.ndarray, length: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(text_at) - 1), np.diff(text_at))
    return np.bincount(text, values * length, len(text_at) - 1) / np.maximum(np.bincount(text, length, len(text_at) - 1), 1)


def ascend(values: np.ndarray, slope, steps: int, rate: float) -> np.ndarray:
    """Follow ``slope`` uphill with steps scaled by the recent size of each slope."""
    pace, spread = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, steps + 1):
        now = slope(values)
        pace, spread = 0.9 * pace + 0.1 * now, 0.99 * spread + 0.01 * now**2
        values = values + rate * (pace / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return values


def fit_lines(features: np.ndarray, length: np.ndarray, text_at: np.ndarray, good: np.ndarray) -> LineModel:
    """Learn from documents given as lines and whether each document is good."""
    width = features.shape[1]
    model = LineModel(np.zeros(width + 1), np.zeros((2, 2)), np.array([8.0, -4.0]))
    if not len(features) or good.all() or not good.any():
        model.scale = np.array([0.0, 30.0 if good.any() or not len(good) else -30.0])
        return model
    label = np.repeat(good, np.diff(text_at)).astype(float)
    of_bad = label == 0
    follows = np.ones(len(label), bool)
    follows[text_at[:-1][np.diff(text_at) > 0]] = False
    at = np.flatnonzero(follows)
    for _ in range(PASSES):
        seen = np.array([[((label[at - 1] == a) & (label[at] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)

        def slope(values: np.ndarray) -> np.ndarray:
            now = LineModel(values[: width + 1], values[width + 1 :].reshape(2, 2), model.scale)
            chance, links = now.chances(features, text_at)
            rest = label - chance
            uphill = np.concatenate([features.T @ rest, [rest.sum()], (seen - links).ravel()]) / len(label)
            return uphill - 1e-4 * values

        values = ascend(np.concatenate([model.weights, model.links.ravel()]), slope, STEPS, 0.1)
        model = LineModel(values[: width + 1], values[width + 1 :].reshape(2, 2), model.scale)
        chance, _ = model.chances(features, text_at)
        worst = np.minimum.reduceat(chance, text_at[:-1][np.diff(text_at) > 0])
        label[of_bad] = ((chance > 0.5) & (chance > np.repeat(worst, np.diff(text_at)[np.diff(text_at) > 0])))[of_bad]
    mean = mean_by_text(chance, length, text_at)
    model.scale = ascend(model.scale, lambda s: np.array([((good - sigmoid(s[0] * mean + s[1])) * x).mean() for x in (mean, 1.0)]), 1000, 0.1)
    return model


def _sample_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, "text"):
            features, length, at = line_features(data, offsets)
            table = np.column_stack([features, length])
            yield pa.record_batch({"good": rows["good"], "lines": pa.array([table[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})


def fit_quality(labelled: DataFrame, docs: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Learn from the texts of ``docs`` and ``labelled`` (doc_id, quality), at most ``sample`` rows
    of it, the first by a hash of their id. Rows without a quality are left out."""
    chosen = labelled.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("good", "text")
    rows = rows.mapInArrow(_sample_lines, "good boolean, lines binary").collect()
    width = 3 * OWN + 1
    tables = [np.frombuffer(r["lines"]).reshape(-1, width) for r in rows]
    lines = np.concatenate([*tables, np.empty((0, width))])
    text_at = np.append(0, np.cumsum([len(t) for t in tables])).astype(np.int64)
    return fit_lines(lines[:, :-1], lines[:, -1], text_at, np.array([r["good"] for r in rows], bool))


def _score(model, name: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                scores = model.scores(*line_features(data, offsets))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], [*rows.schema.names, name])

    return score


def scored(docs: DataFrame, model: LineModel, name: str = "score") -> DataFrame:
    """The rows of ``docs`` with the score of their text in the new column ``name``."""
    return docs.mapInArrow(_score(model, name), StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def quality(docs: DataFrame, model: LineModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): ``score``, 0 to 1, and ``predicted``, 1 if it
    reaches ``threshold``. Null, empty and blank-line-only texts score 0."""
    scores = scored(docs.select("doc_id", "text"), model).select("doc_id", "score")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out() -> F.Column:
    """The quarter of all documents whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables, "documents")
    model = fit_quality(read_table(spark, tables, "labels").where(~held_out()), docs)
    return quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the quality model accepts, each row judged by its own text."""
    model = fit_quality(read_table(spark, tables, "labels").where(~held_out()), docs)
    score = free_name(docs, "score")
    return scored(docs, model, score).where(F.col(score) >= THRESHOLD).select(docs.columns)
