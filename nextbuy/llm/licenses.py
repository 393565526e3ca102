"""Find license texts and license notices inside documents.

Every document is cut into overlapping windows, about two to four times as long as the license text
they are compared with, so that a copy lies wholly inside one of them wherever it starts. A window is
a candidate if it agrees with the text on one of :data:`BANDS` MinHash bands of one value each.
Candidates are then compared exactly: the share of the text's word shingles that the window contains.
A copy that just reaches the share agrees on no band, and is missed, about once in 700,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm.tables import read_table
from nextbuy.llm.words import Words, alphanumeric, gram_places, grams, lowered, mix, text_blocks

WORDS = 3
PERCENT = 80
NOTICE = 20  # texts with fewer shingles must occur whole: one other word can name another license
BANDS = 64
SHORTEST = 4  # shingles in the smallest block; two blocks make a window

# Phrases that name a license and its version.
NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "version 2 of the GNU General Public License"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "version 3 of the GNU General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("MIT", "under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
)


def known_texts() -> list[tuple[str, str]]:
    """(license, text) of every notice and of every whole license text of the package."""
    whole = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("nextbuy.llm").joinpath("license_texts").iterdir()]
    return [*NOTICES, *sorted(whole)]


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle at every place of a block of texts, and where each text's shingles start."""
    words = Words(data, offsets, alphanumeric())
    places, owner = gram_places(words.text_at, WORDS)
    found = grams(words.hashes(lowered()), WORDS)[places] if len(places) else np.empty(0, np.uint64)
    return found, np.searchsorted(owner, np.arange(len(offsets)))


class Reference:
    """One license text: its distinct shingles, and the size of the blocks it is looked for in."""

    def __init__(self, name: str, text: str, seeds: np.ndarray):
        data = np.frombuffer(text.encode(), np.uint8)
        found, _ = shingles(data, np.array([0, len(data)]))
        if not len(found):
            raise ValueError(f"a text of {name} has fewer than {WORDS} words")
        self.name, self.shingles = name, np.unique(found)
        self.block = max(SHORTEST, 1 << (len(found) - 1).bit_length())
        self.marks = [(self.shingles * seed).min() for seed in seeds]

    def inside(self, window: np.ndarray) -> bool:
        shared = np.isin(self.shingles, window).sum()
        return 100 * int(shared) >= (100 if len(self.shingles) < NOTICE else PERCENT) * len(self.shingles)


class Blocks:
    """Blocks of ``size`` shingles, cut anew in every text; the last one of a text may be shorter."""

    def __init__(self, text_at: np.ndarray, size: int):
        many = -(-np.diff(text_at) // size)
        self.text = np.repeat(np.arange(len(many)), many)
        self.number = np.arange(len(self.text)) - np.repeat(np.cumsum(many) - many, many)
        self.starts = text_at[self.text] + self.number * size
        self.stops = np.minimum(self.starts + 2 * size, text_at[self.text + 1])  # of the windows
        self.goes_on = np.flatnonzero(self.text[1:] == self.text[:-1])
        self.merged = np.flatnonzero(self.number % 2 == 0)  # where blocks of twice the size start


class LicenseIndex:
    """License texts by the size of their blocks, with their MinHash values."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.seeds = mix(np.arange(BANDS, dtype=np.uint64), 31) | np.uint64(1)
        self.references = [Reference(name, text, self.seeds) for name, text in texts]

    def licenses(self, found: np.ndarray, text_at: np.ndarray) -> list[set[str]]:
        """The names of the licenses in each text of a block."""
        names: list[set[str]] = [set() for _ in text_at[1:]]
        if not len(found):
            return names
        largest = max(r.block for r in self.references)
        levels = [Blocks(text_at, SHORTEST << k) for k in range((largest // SHORTEST).bit_length())]
        by_level = [[r for r in self.references if r.block == SHORTEST << k] for k in range(len(levels))]
        agree = [np.zeros((len(refs), len(blocks.text)), bool) for refs, blocks in zip(by_level, levels)]
        for band, seed in enumerate(self.seeds):
            least = np.minimum.reduceat(found * seed, levels[0].starts)
            for refs, blocks, hits in zip(by_level, levels, agree):
                if refs:
                    window = least.copy()
                    window[blocks.goes_on] = np.minimum(least[blocks.goes_on], least[blocks.goes_on + 1])
                    for ref, hit in zip(refs, hits):
                        hit |= window == ref.marks[band]
                least = np.minimum.reduceat(least, blocks.merged)
        for refs, blocks, hits in zip(by_level, levels, agree):
            for which, place in zip(*(x.tolist() for x in np.nonzero(hits))):
                ref, own = refs[which], names[blocks.text[place]]
                if ref.name not in own and ref.inside(found[blocks.starts[place] : blocks.stops[place]]):
                    own.add(ref.name)
        return names


def _scan(index):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                names = index.value.licenses(*shingles(data, offsets))
                yield pa.record_batch({"doc_id": rows["doc_id"], "licenses": pa.array([sorted(x) for x in names], pa.list_(pa.string()))})

    return scan


def find_licenses(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), the sorted names of the ``licenses`` that its text holds.

    ``texts`` lists (license, text) to look for, by default :func:`known_texts`. Words are runs of
    letters and digits in any case, so line breaks and punctuation don't matter. Null and empty texts
    hold no license.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(known_texts() if texts is None else texts))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan(index), f"doc_id {kind}, licenses array<string>")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many licenses every document holds, and which."""
    found = find_licenses(read_table(spark, tables, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_join("licenses", ",").alias("licenses"))
