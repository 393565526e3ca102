"""Count-min sketches of 64-bit keys: each task counts its own keys, and the counts are added up.

A sketch has ``depth`` rows of ``2**bits`` cells; a key counts in one cell of each row, so the
lowest of its cells never understates how often it occurred. Counts stop at ``most``. The size of
the finished sketch is fixed by these parameters, whatever the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.words import mix

SPAN_BITS = 16
BUFFERED_KEYS = 1 << 22


@dataclass(frozen=True)
class Shape:
    depth: int
    bits: int
    most: int

    @property
    def count_type(self) -> np.dtype:
        return np.dtype(np.uint8 if self.most < 256 else np.uint32)

    def cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (mix(keys, 100 + row) >> np.uint64(64 - self.bits)).astype(np.int64) + (row << self.bits)


def _packed(places: np.ndarray) -> bytes:
    """The cells in ``places``, one by one or as one bit for each cell of the span, whichever is shorter."""
    if places.nbytes < 2**SPAN_BITS // 8:
        return places.tobytes()
    filled = np.zeros(2**SPAN_BITS, bool)
    filled[places] = True
    return np.packbits(filled).tobytes()


def _unpacked(packed: np.ndarray) -> np.ndarray:
    """What selects the cells that :func:`_packed` was given, in ascending order."""
    return np.unpackbits(packed).view(bool) if packed.nbytes == 2**SPAN_BITS // 8 else packed.view(np.uint16)


def _task_counts(keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], shape: Shape):
    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(held)
        for row in range(shape.depth):
            cells, counts = np.unique(shape.cells(keys, row), return_counts=True)
            counts = np.minimum(counts, shape.most).astype(shape.count_type)
            spans, first = np.unique(cells >> SPAN_BITS, return_index=True)
            edges = np.append(first, len(cells))
            places = (cells & (2**SPAN_BITS - 1)).astype(np.uint16)
            parts = list(zip(edges[:-1], edges[1:]))
            yield pa.record_batch({
                "span": pa.array(spans, pa.int64()),
                "places": pa.array([_packed(places[a:b]) for a, b in parts], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary()),
            })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= BUFFERED_KEYS:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    return count


def _add_up(shape: Shape, at_least: int | None):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for span, places, counts in zip(batch["span"].to_pylist(), batch["places"], batch["counts"]):
                cells = total.setdefault(span, np.zeros(2**SPAN_BITS, shape.count_type))
                at = _unpacked(np.frombuffer(places.as_buffer(), np.uint8))
                more = np.frombuffer(counts.as_buffer(), shape.count_type)
                cells[at] += np.minimum(more, shape.most - cells[at])
        for span, cells in total.items():
            packed = cells if at_least is None else np.packbits(cells >= at_least, bitorder="little")
            yield pa.record_batch({"span": pa.array([span], pa.int64()), "cells": pa.array([packed.tobytes()], pa.binary())})

    return add


def _merged(frame: DataFrame, keys_of, shape: Shape, at_least: int | None, cell_bits: int) -> np.ndarray:
    parts = frame.mapInArrow(_task_counts(keys_of, shape), "span long, places binary, counts binary")
    whole = parts.repartition("span").mapInArrow(_add_up(shape, at_least), "span long, cells binary")
    width = 2**SPAN_BITS * cell_bits // 8
    out = np.zeros((shape.depth << shape.bits) * cell_bits // 8, np.uint8)
    for row in whole.toLocalIterator():
        out[row["span"] * width : (row["span"] + 1) * width] = np.frombuffer(row["cells"], np.uint8)
    return out


def counts(frame: DataFrame, keys_of, shape: Shape) -> np.ndarray:
    """The counts of every cell for the keys that ``keys_of`` takes from the batches of ``frame``."""
    return _merged(frame, keys_of, shape, None, 8 * shape.count_type.itemsize).view(shape.count_type)


def repeated_cells(frame: DataFrame, keys_of, shape: Shape, at_least: int = 2) -> np.ndarray:
    """One bit per cell, set where ``at_least`` keys fell."""
    return _merged(frame, keys_of, shape, at_least, 1)


def maybe_repeated(bits: np.ndarray, shape: Shape, keys: np.ndarray) -> np.ndarray:
    """False only for keys that occurred less often than the bits ask for."""
    out = np.ones(len(keys), bool)
    for row in range(shape.depth):
        cells = shape.cells(keys, row)
        out &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return out


def rows_among(frame: DataFrame, column: str, keys: DataFrame, bits: int) -> DataFrame:
    """The rows of ``frame`` whose ``column`` is in ``keys``, a table of one column of longs, and a few others.

    Every task gets one bit for each of ``2**bits`` cells, so nothing is shuffled but ``keys``. A join on
    the result then moves few rows in vain.
    """
    shape = Shape(depth=1, bits=bits, most=1)

    def values(batch: pa.RecordBatch) -> np.ndarray:
        return batch[column].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)

    wanted = keys.toDF(column).where(F.col(column).isNotNull())
    cells = repeated_cells(wanted, lambda batch: iter([values(batch)]), shape, at_least=1)
    found = frame.sparkSession.sparkContext.broadcast(cells)

    def among(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_repeated(found.value, shape, values(batch))))

    return frame.where(F.col(column).isNotNull()).mapInArrow(among, frame.schema)
