"""Remove long byte strings that occur more than once anywhere in a corpus.

Texts are parsed into phrases that end wherever a rolling hash of the last bytes hits a trigger, so
equal strings contain equal phrases. A count sketch of the dictionary shows which phrases occur
once. No string around such a phrase can repeat, which rules out nearly all places of text that is
not copied.

Places left are taken in stretches, laid out from the first trigger behind them, so that copies have
the same ones. A stretch whose whole surroundings repeat is settled by one comparison. The strings
at its single places are compared only where surroundings differ around an equal core, which is near
the edges of copies. Comparisons use two independent hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm import count_min
from nextbuy.llm.tables import kept, read_table
from nextbuy.llm.words import U64, _powers, mix, text_blocks

LENGTH = 400
TRIGGER_BYTES = 16
TRIGGER_BITS = 6
STRETCH = 32
BLOCK = 1 << 19
PHRASES = count_min.Shape(depth=2, bits=26, most=2)


class SpanHashes:
    """Hashes of any spans of a block of bytes."""

    def __init__(self, data: np.ndarray, seed: int):
        up, self.down = _powers(1 << int(len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(mix(np.arange(256, dtype=U64), seed)[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.down[starts])


def triggers(hashes: SpanHashes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The end of every trigger that lies in one text, and that text."""
    rolling = hashes.sums[TRIGGER_BYTES:] - hashes.sums[:-TRIGGER_BYTES]
    rolling *= hashes.down[: len(rolling)]
    hits = np.flatnonzero(rolling < U64(1 << (64 - TRIGGER_BITS))) + TRIGGER_BYTES
    text = np.searchsorted(offsets, hits - TRIGGER_BYTES, "right") - 1
    inside = hits <= offsets[text + 1]
    return hits[inside], text[inside]


def phrases(hits: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of every phrase between two triggers of the same text."""
    same = text[1:] == text[:-1]
    return hits[:-1][same], hits[1:][same]


def _phrase_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(batch, "text", BLOCK):
        hashes = SpanHashes(data, 31)
        yield hashes(*phrases(*triggers(hashes, offsets)))


def possible_places(hashes: SpanHashes, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray, cells: np.ndarray, length: int) -> np.ndarray:
    """Places whose string of ``length`` bytes lies in one text and holds no phrase, of those
    from ``begin`` to ``end``, that is unique."""
    once = ~count_min.maybe_repeated(cells, PHRASES, hashes(begin, end))
    begin, end = begin[once], end[once]
    first = np.maximum(end - length, offsets[np.searchsorted(offsets, begin - 1, "right") - 1])
    last = begin - TRIGGER_BYTES
    some = first <= last
    edges = np.zeros(offsets[-1] + 2, np.int32)
    np.add.at(edges, first[some], 1)
    np.add.at(edges, last[some] + 1, -1)
    for a, b in zip(np.maximum(offsets[1:] - length + 1, offsets[:-1]), offsets[1:]):
        edges[a] += 1
        edges[b] -= 1
    return np.flatnonzero(np.cumsum(edges[:-2]) == 0)


def stretches(places: np.ndarray, hits: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut places into stretches by their distance to the first trigger in their string.

    Returns each stretch's first place, its number of places and the start of its core: the
    ``length - STRETCH + 1`` bytes that all strings of such a stretch share. The core starts at -1
    for places whose string has no trigger.
    """
    if not len(places):
        return places, places, places
    ahead = np.append(hits, np.iinfo(np.int64).max)[np.searchsorted(hits, places + TRIGGER_BYTES)]
    core = np.where(ahead <= places + length, ahead - (ahead - places) // STRETCH * STRETCH, -1)
    first = np.flatnonzero(np.append(True, np.diff(core) != 0))
    return places[first], np.diff(np.append(first, len(places))), core[first]


def _found(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, hashes: SpanHashes, first: np.ndarray, last: np.ndarray, core: np.ndarray, length: int) -> pa.RecordBatch:
    """One row per distinct text around places ``first`` to ``last``, with its count in this block.
    Its other copies here are known to repeat: they follow as runs, each under a key of its own."""
    keys, one, many = np.unique(hashes(first, last + length), return_index=True, return_counts=True)
    check = SpanHashes(data if len(one) else data[:0], 41)(first[one], last[one] + length) >> U64(33)
    again = np.ones(len(first), bool)
    again[one] = False
    a, b = first[again], last[again]
    breaks = np.flatnonzero(np.append(True, a[1:] != b[:-1] + 1)[: len(a)])
    start = np.concatenate([first[one], a[breaks]])
    stop = np.concatenate([last[one], b[np.append(breaks[1:], len(a))[: len(breaks)] - 1]])
    text = np.searchsorted(offsets, start, "right") - 1
    doc = rows["doc_id"].to_numpy(zero_copy_only=False)[text]
    own = mix(doc[len(one) :].astype(U64) * U64(2**32) + (start - offsets[text])[len(one) :].astype(U64), 37)
    return pa.record_batch({
        "key": np.concatenate([keys, own]).view(np.int64),
        "check": np.append(check, np.zeros(len(own), U64)).astype(np.int32),
        "core": np.concatenate([core[one], own]).view(np.int64),
        "doc_id": doc, "run": (start - offsets[text]) * 2**32 + stop - start + 1,
        "n": np.append(np.minimum(many, 2), np.full(len(own), 2)).astype(np.int32),
    })


FOUND = "key long, check int, core long, doc_id long, run long, n int"


def _places(cells, mixed, length: int):
    """The stretches of possible places; or, given the ``mixed`` cores, the single places that
    stretches leave open."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text", BLOCK):
                hashes = SpanHashes(data, 31)
                hits, text = triggers(hashes, offsets)
                possible = possible_places(hashes, offsets, *phrases(hits, text), cells.value, length)
                first, many, core = stretches(possible, hits, length)
                has_core = core >= 0
                keys = np.zeros(len(core), U64)
                keys[has_core] = hashes(core[has_core], core[has_core] + length - STRETCH + 1)
                if mixed is None:
                    last = possible[np.cumsum(many) - 1] if len(many) else first
                    yield _found(rows, data, offsets, hashes, first[has_core], last[has_core], keys[has_core], length)
                else:
                    still_open = ~has_core | count_min.maybe_repeated(mixed.value, PHRASES, keys)
                    single = possible[np.repeat(still_open, many)]
                    yield _found(rows, data, offsets, hashes, single, single, np.zeros(len(single), U64), length)

    return places


def _core_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield batch["core"].to_numpy(zero_copy_only=False).view(U64)


def _repeated(found: DataFrame) -> DataFrame:
    times = F.sum("n").over(Window.partitionBy("key", "check"))
    return found.withColumn("times", times).where("times > 1").select("doc_id", "run")


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for text, runs in zip(batch["text"], batch["runs"]):
                data = np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)
                stay = data
                spans = 0
                if runs.is_valid and len(data):
                    run = runs.values.to_numpy()
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, np.minimum(run >> 32, len(data)), 1)
                    np.add.at(edges, np.minimum((run >> 32) + (run & (2**32 - 1)) + length - 1, len(data)), -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    stay, spans = data[~gone], int((gone & ~np.append(False, gone[:-1])).sum())
                for name, value in (("kept", stay.tobytes()), ("n_bytes", len(data)), ("n_removed", len(data) - len(stay)), ("n_spans", spans)):
                    out[name].append(value)
            yield pa.record_batch({"doc_id": batch["doc_id"], **{k: pa.array(v, pa.binary() if k == "kept" else pa.int64()) for k, v in out.items()}})

    return cut


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) without any byte of a repeated string.

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers it also starts at any
    other place, in the same text or another; all copies go. Returns ``doc_id``, ``kept`` (the bytes
    that stay, which may cut characters), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    Null texts are empty. ``doc_id`` must be an integer without repeats; rows without one are kept
    whole and don't count as copies.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null")
    send = docs.sparkSession.sparkContext.broadcast
    cells = send(count_min.repeated_cells(named.select("text"), _phrase_keys, PHRASES))
    around = kept(named.mapInArrow(_places(cells, None, length), FOUND), "byte-stretches")
    cores = around.groupBy("core").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    mixed = send(count_min.repeated_cells(cores.select("core"), _core_keys, PHRASES, at_least=1))
    single = named.mapInArrow(_places(cells, mixed, length), FOUND)
    runs = _repeated(around).union(_repeated(single)).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))
    whole = texts.join(kept(runs, "byte-runs"), "doc_id", "left").select("doc_id", "text", "runs")
    return whole.mapInArrow(_cut(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_byte_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is repeated byte for byte, and a digest of what stays."""
    cut = without_repeated_bytes(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
