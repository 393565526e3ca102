"""Word and n-gram hashing over whole Arrow batches of texts.

Texts are handled as UTF-8 bytes. Every separator is an ASCII byte, which never occurs inside a
multi-byte character, so byte positions cut texts exactly where character positions would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
HASH_SPAN = 1 << 17
BASE = 0x9E3779B97F4A7C15 | 5
U64 = np.uint64


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; different seeds give independent results."""
    x = x + U64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def lowered() -> np.ndarray:
    """Byte map that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def non_space() -> np.ndarray:
    """True for the bytes of words that are separated by space, tab, or line and page breaks."""
    keep = np.ones(256, bool)
    keep[[0x20, *range(0x09, 0x0E)]] = False
    return keep


def alphanumeric() -> np.ndarray:
    """True for ASCII letters and digits and for every byte of a non-ASCII character."""
    keep = np.zeros(256, bool)
    for low, high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        keep[low : high + 1] = True
    return keep


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2**64)
    both = []
    for base in (BASE, inverse):
        steps = np.full(n, U64(base % 2**64))
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` text bytes, a longer text alone.

    Yields the rows, their texts' bytes end to end, and the offsets of the texts in them. Null
    texts are empty.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


class Words:
    """The words of a block of texts: where each starts and ends, and each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, keep: np.ndarray):
        inside = keep[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        first[filled] = inside[filled]
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        last[ends] = inside[ends]
        self.data = data
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.text_at = np.searchsorted(self.starts, offsets)

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.text_at)

    def hashes(self, as_byte: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word; ``as_byte`` maps bytes first, for instance to lower case."""
        values = mix(np.arange(256, dtype=U64) if as_byte is None else as_byte.astype(U64), 7)
        out = np.empty(len(self.starts), U64)
        at = 0
        while at < len(out):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + HASH_SPAN)))
            low, high = self.starts[at], self.ends[to - 1]
            up, down = _powers(max(2 * HASH_SPAN, 1 << int(high - low).bit_length()))
            sums = np.zeros(high - low + 1, U64)
            np.cumsum(values[self.data[low:high]] * up[: high - low], out=sums[1:])
            begins = self.starts[at:to] - low
            out[at:to] = (sums[self.ends[at:to] - low] - sums[begins]) * down[begins]
            at = to
        return mix(out)


def grams(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive values; the last ``n - 1`` places have none."""
    if len(hashes) < n:
        return np.empty(0, U64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= U64(BASE + 16 * seed)
        out += hashes[k : k + size]
    return mix(out, seed)


def gram_places(text_at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``n``-grams that lie inside one text, and the text of each."""
    many = np.maximum(np.diff(text_at) - n + 1, 0)
    owner = np.repeat(np.arange(len(many)), many)
    return np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + text_at[:-1][owner], owner
