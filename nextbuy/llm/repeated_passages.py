"""Remove passages that an earlier document already holds, judged on windows of words.

Most windows of a corpus occur once. A count-min sketch finds nearly all of those in a first
pass: every window is counted under one of the shorter word sequences inside it, the one with the
lowest hash, so equal windows count together and neighbouring windows mostly share one count. The
sketch never understates, so only windows that it says may repeat go on to the second pass, which
groups them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm import count_min
from nextbuy.llm.tables import kept, read_table
from nextbuy.llm.words import Words, gram_places, grams, mix, non_space, text_blocks

WINDOW = 13
CELLS = count_min.Shape(depth=2, bits=27, most=2)


def lowest_gram(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window of ``size`` words: its place, and the place and hash of its lowest inner gram."""
    inner = (size + 1) // 2
    inside = grams(hashes, inner, 5)
    places, _ = gram_places(words.text_at, size)
    at, low = places.copy(), inside[places]
    for step in range(1, size - inner + 1):
        other = inside[places + step]
        less = other < low
        low[less] = other[less]
        at[less] = places[less] + step
    return places, at, low


def _counted(size: int):
    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_blocks(batch, "text"):
            words = Words(data, offsets, non_space())
            _, at, low = lowest_gram(words, words.hashes(), size)
            yield low[np.append(True, at[1:] != at[:-1])] if len(at) else low

    return keys


def _windows(cells, size: int):
    """Windows that may repeat. Of those that repeat within a block of texts, only one in the lowest
    document is left to compare; the others are ``found`` at once, under a key of their own."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                words = Words(data, offsets, non_space())
                hashes = words.hashes()
                places, _, low = lowest_gram(words, hashes, size)
                places = places[count_min.maybe_repeated(cells.value, CELLS, low)]
                text = np.searchsorted(words.text_at, places, "right") - 1
                doc = rows["doc_id"].to_numpy(zero_copy_only=False)[text]
                key = grams(hashes, size)[places].view(np.int64)
                order = np.lexsort((doc, key))
                key, doc, places, text = key[order], doc[order], places[order], text[order]
                first = np.ones(len(key), bool)
                first[1:] = key[1:] != key[:-1]
                found = doc > doc[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(key) else first
                own = mix(key.view(np.uint64) + places.astype(np.uint64) * np.uint64(3), 9).view(np.int64)
                check = (grams(hashes, size, 1)[places] >> np.uint64(33)).astype(np.int32)
                yield pa.record_batch({
                    "key": np.where(found, own, key), "check": check, "doc_id": doc,
                    "start": (places - words.text_at[text]).astype(np.int32), "found": found,
                })

    return windows


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, all_words, removed = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                all_words.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + size + 1, np.int32)
                    at = starts.values.to_numpy()
                    at = at[at + size <= len(words)]
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    words = [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
                removed.append(all_words[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(all_words, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            })

    return cut


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) without the passages found in an earlier document.

    A word goes if any window of ``size`` words that covers it also starts in a document with a
    smaller ``doc_id``. Returns ``doc_id``, ``text`` (the words that stay, joined by one space),
    ``n_words`` and ``n_removed``. Null texts have no words. ``doc_id`` must be an integer; rows
    without one keep their words, and rows repeating one lose what is found for any of them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null")
    cells = docs.sparkSession.sparkContext.broadcast(count_min.repeated_cells(named.select("text"), _counted(size), CELLS))
    windows = named.mapInArrow(_windows(cells, size), "key long, check int, doc_id long, start int, found boolean")
    first = F.min("doc_id").over(Window.partitionBy("key", "check"))
    repeated = windows.withColumn("first", first).where("found or doc_id > first")
    starts = kept(repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "repeats")
    whole = texts.join(starts, "doc_id", "left").select("doc_id", "text", "starts")
    return whole.mapInArrow(_cut(size), "doc_id long, text string, n_words long, n_removed long")


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of what stays."""
    cut = without_repeats(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
