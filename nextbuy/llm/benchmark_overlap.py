"""Find benchmark text inside training documents.

A prefix-filtered join between documents and the word windows of benchmark items. A document
contains a window only if it contains every word of it, so one word per window, the necessary
prefix under a rarest-first order, is enough to find each candidate place. Places where the
window would leave the document are dropped by position, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm.tables import free_name, read_table
from nextbuy.llm.words import Words, alphanumeric, lowered, text_blocks

WINDOW = 10
INDEX_WORDS = 2_000_000
SPANS = "array<struct<start:int,stop:int>>"


class WindowIndex:
    """The distinct windows of some benchmark items, found through their rarest word."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], size: int):
        owners: dict[bytes, set[str]] = {}
        for name, words in items:
            for at in range(max(1, len(words) - size + 1) if len(words) else 0):
                owners.setdefault(words[at : at + size].tobytes(), set()).update([name] if name is not None else [])
        windows = [np.frombuffer(x, np.uint64) for x in owners]
        self.names = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in windows], np.int64)
        self.words = np.zeros((len(windows), size), np.uint64)
        for k, x in enumerate(windows):
            self.words[k, : len(x)] = x
        self.vocabulary = np.unique(np.concatenate([*windows, np.empty(0, np.uint64)]))

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        """Index every window under its word with the lowest count, ties to the lower hash."""
        seen = np.array([counts.get(int(x), 0) for x in self.vocabulary.view(np.int64)], np.int64)
        rank = np.empty(len(seen), np.int64)
        rank[np.lexsort((self.vocabulary, seen))] = np.arange(len(seen))
        width = self.words.shape[1]
        ranks = rank[np.minimum(np.searchsorted(self.vocabulary, self.words), len(rank) - 1)]
        ranks[np.arange(width) >= self.lengths[:, None]] = len(rank)
        self.place = ranks.argmin(axis=1)
        rarest = self.words[np.arange(len(self.words)), self.place]
        self.by_word = np.argsort(rarest, kind="stable")
        self.keys, first = np.unique(rarest[self.by_word], return_index=True)
        self.key_at = np.append(first, len(rarest))

    def occurrences(self, hashes: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (start, window) at which a window lies wholly inside one text."""
        spots, key = members(hashes, self.keys)
        many = np.diff(self.key_at)[key]
        spot = np.repeat(spots, many)
        window = self.by_word[np.arange(len(spot)) - np.repeat(np.cumsum(many) - many - self.key_at[key], many)]
        start = spot - self.place[window]
        text = np.searchsorted(text_at, spot, "right") - 1
        fits = (start >= text_at[text]) & (start + self.lengths[window] <= text_at[text + 1])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            there = np.minimum(start + k, len(hashes) - 1)
            same = (hashes[there] == self.words[window, k]) | (k >= self.lengths[window])
            start, window = start[same], window[same]
        return start, window


def members(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that are among the sorted ``keys``, and the key of each."""
    if not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    maybe = np.zeros(1 << 20, bool)
    maybe[keys >> np.uint64(44)] = True
    places = np.flatnonzero(maybe[values >> np.uint64(44)])
    key = np.minimum(np.searchsorted(keys, values[places]), len(keys) - 1)
    real = keys[key] == values[places]
    return places[real], key[real]


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, "text"):
            words = Words(data, offsets, alphanumeric())
            hashes = words.hashes(lowered())
            packed = [hashes[a:b].tobytes() for a, b in zip(words.text_at[:-1], words.text_at[1:])]
            yield pa.record_batch({"item": rows.column("item"), "words": pa.array(packed, pa.binary())})


def _vocabulary_counts(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = vocabulary.value
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch, "text"):
                _, key = members(Words(data, offsets, alphanumeric()).hashes(lowered()), keys)
                total += np.bincount(key, minlength=len(keys))
        found = np.flatnonzero(total)
        yield pa.record_batch({"word": keys[found].view(np.int64), "n": total[found]})

    return count


def _find(index):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: WindowIndex = index.value
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                words = Words(data, offsets, alphanumeric())
                start, window = windows.occurrences(words.hashes(lowered()), words.text_at)
                text = np.searchsorted(words.text_at, start, "right") - 1
                spans: list[list] = [[] for _ in range(len(rows))]
                names: list[set] = [set() for _ in range(len(rows))]
                for t, s, w in zip(text.tolist(), (start - words.text_at[text]).tolist(), window.tolist()):
                    spans[t].append({"start": s, "stop": s + int(windows.lengths[w])})
                    names[t].update(windows.names[w])
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "n_words": pa.array(words.counts(), pa.int64()),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    "items": pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                })

    return find


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = WINDOW, index_words: int = INDEX_WORDS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), the parts it shares with ``items`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is ``size`` consecutive words of an item, or a shorter item's whole text. The result
    has ``doc_id``, ``n_words``, ``spans`` (word ranges of all occurring windows) and ``items``
    (ids of the items they come from, as text).

    Null or empty texts have no words and match nothing. Rows that share a ``doc_id`` are judged
    as one document. Items are indexed in groups of about ``index_words`` words, each of which is
    sent to the executors on its own, so the index in memory does not grow with the benchmark.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    packed = items.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(_item_words, "item string, words binary").cache()
    try:
        total = packed.agg(F.sum(F.length("words") / 8)).first()[0] or 0
        groups = int(total // index_words) + 1
        found = None
        for group in range(groups):
            rows = packed.where(F.pmod(F.xxhash64("item", "words"), F.lit(groups)) == group).collect()
            index = WindowIndex([(r["item"], np.frombuffer(r["words"], np.uint64)) for r in rows], size)
            if len(index.vocabulary):
                counts = texts.select("text").mapInArrow(_vocabulary_counts(spark.sparkContext.broadcast(index.vocabulary)), "word long, n long")
                index.order_by_rarity({r["word"]: r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()})
            else:
                index.order_by_rarity({})
            part = texts.mapInArrow(_find(spark.sparkContext.broadcast(index)), f"{texts.schema['doc_id'].simpleString().replace(':', ' ')}, n_words long, spans {SPANS}, items array<string>")
            found = part if found is None else found.unionAll(part)
    finally:
        packed.unpersist()
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def covered(spans: str) -> F.Column:
    """How many words the ranges in column ``spans`` cover together."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(
            F.greatest(acc["upto"], x["stop"]).alias("upto"),
            (acc["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(acc["upto"], x["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document comes from the benchmark, and from which items."""
    hits = benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select(
        "doc_id", "n_words", covered("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that share no window with the benchmark. Rows without an id are told apart by their text."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    hits = benchmark_overlap(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, tables, "benchmark"))
    return keyed.join(hits.where(F.size("spans") > 0).select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)
