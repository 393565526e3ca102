"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut at two random words into prefix, middle and suffix, and the middle moves to the end
behind markers. A cut names a word by its rank, and a rank index of the text gives its place: a few
straight lines, each near every word end that it covers, foretell the place, and a stored correction
of one byte makes it exact. The index takes little more than a byte a word, so it can be kept and
asked again for other cuts without splitting the texts anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm.tables import read_table
from nextbuy.llm.words import Words, non_space, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 127  # farthest that a line may pass from a word end, in bytes
SEED = 42
CHANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80


@dataclass
class RankIndex:
    """Places of the word ends of many texts, by text and rank; rank 0 is the start of a text.

    ``text_at`` holds each text's first rank among those of all texts, ``first`` the rank at which
    each line starts, ``start`` and ``slope`` its course, and ``corrections`` what each rank's line
    lacks.
    """

    text_at: np.ndarray
    first: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    corrections: np.ndarray

    def _foretold(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return np.rint(self.start[line] + self.slope[line] * (ranks - self.first[line])).astype(np.int64)

    def places(self, texts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The place after the first ``ranks`` words of each of ``texts``, from the text's start."""
        at = self.text_at[texts] + ranks
        return self._foretold(at) + self.corrections[at]


def fit_ranks(ends: np.ndarray, text_at: np.ndarray, error: int = ERROR) -> RankIndex:
    """Fit lines to the rising places ``ends`` of all texts, whose first ranks are ``text_at``.

    A text starts with one line from its first to its last place. A line that passes any place by
    more than ``error`` is cut in half until none does.
    """
    size = np.diff(np.append(text_at, len(ends)))
    open_first, open_size, done = text_at, size, []
    while len(open_first):
        start = ends[open_first].astype(np.float64)
        slope = (ends[open_first + open_size - 1] - start) / np.maximum(open_size - 1, 1)
        within = np.arange(open_size.sum()) - np.repeat(np.cumsum(open_size) - open_size, open_size)
        rank = np.repeat(open_first, open_size) + within
        lack = np.abs(ends[rank] - np.rint(np.repeat(start, open_size) + np.repeat(slope, open_size) * within))
        fits = np.maximum.reduceat(lack, np.cumsum(open_size) - open_size) <= error
        done.append(np.stack([open_first[fits], start[fits], slope[fits]]))
        half = (open_size[~fits] + 1) // 2
        open_first = np.stack([open_first[~fits], open_first[~fits] + half], 1).ravel()
        open_size = np.stack([half, open_size[~fits] - half], 1).ravel()
    lines = np.concatenate(done, axis=1) if done else np.empty((3, 0))
    lines = lines[:, np.argsort(lines[0])]
    index = RankIndex(text_at, lines[0].astype(np.int64), lines[1], lines[2], np.zeros(len(ends), np.int8))
    index.corrections = (ends - index._foretold(np.arange(len(ends)))).astype(np.int8 if error < 128 else np.int64)
    return index


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places after each word of each text, from the text's start, and each text's first one.

    A word takes the white space before it; white space at the end of a text counts as a word. The
    first place of every text is 0.
    """
    words = Words(data, offsets, non_space())
    many = words.counts()
    sizes = np.diff(offsets)
    last = np.zeros(len(many), np.int64)
    last[many > 0] = words.ends[words.text_at[1:][many > 0] - 1] - offsets[:-1][many > 0]
    tail = last < sizes
    ranks = 1 + many + tail
    text_at = np.cumsum(ranks) - ranks
    ends = np.zeros(int(ranks.sum()), np.int64)
    owner = np.repeat(np.arange(len(many)), many)
    ends[text_at[owner] + 1 + np.arange(len(owner)) - words.text_at[:-1][owner]] = words.ends - offsets[:-1][owner]
    ends[text_at[tail] + ranks[tail] - 1] = sizes[tail]
    return ends, text_at


def _characters(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Characters between two places of each text."""
    leads = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return leads[offsets[:-1] + stops] - leads[offsets[:-1] + starts]


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, "text"):
            ends, text_at = word_ends(data, offsets)
            index = fit_ranks(ends, text_at)
            n = np.diff(np.append(text_at, len(ends))) - 1
            cuts = np.stack([rows[c].to_numpy() % (n + 1) for c in ("cut_1", "cut_2")])
            texts = np.arange(len(n))
            low, high = (index.places(texts, ranks) for ranks in (cuts.min(axis=0), cuts.max(axis=0)))
            forms, outputs = [], []
            draws = zip(rows["changed"].to_pylist(), rows["suffix_first"].to_pylist())
            for (changed, suffix_first), a, b, x, y in zip(draws, offsets.tolist(), offsets[1:].tolist(), low.tolist(), high.tolist()):
                text = data[a:b].tobytes()
                if not changed or not text or any(m in text for m in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                first, last = marks[0] + text[:x], marks[1] + text[y:]
                forms.append("spm" if suffix_first else "psm")
                outputs.append((last + first if suffix_first else first + last) + marks[2] + text[x:y])
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.record_batch({
                "doc_id": rows["doc_id"], "n": pa.array(n, pa.int64()), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(_characters(data, offsets, np.zeros_like(low), low), pa.int64(), mask=plain),
                "middle_chars": pa.array(_characters(data, offsets, low, high), pa.int64(), mask=plain),
                "text": pa.array(outputs, pa.binary()).cast(pa.string()),
            })


def fill_in_middle(docs: DataFrame, seed: int = SEED, changed: int = CHANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) with their middle moved to the end in ``changed`` percent.

    Per document: ``doc_id``, ``n`` (words), ``form``, ``prefix_chars``, ``middle_chars`` (null in
    plain texts) and the new ``text``. The form is ``spm`` (suffix, prefix, middle) in ``suffix_first``
    percent of the changed texts and ``psm`` in the others. ``plain`` texts stay as they are: those
    not drawn, empty ones (null becomes empty), and those that hold a marker. All draws come from a
    hash of seed and ``doc_id``, so rows that repeat an id are cut at like ranks; rows without one
    share the draw of an empty id.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")
    drawn = docs.select(
        "doc_id", "text", draw(1).alias("cut_1"), draw(2).alias("cut_2"),
        (draw(3) % 100 < changed).alias("changed"), (draw(4) % 100 < suffix_first).alias("suffix_first"),
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(_rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: str = "text", form: str = "form") -> Column:
    """The text as it was before :func:`fill_in_middle`."""
    part = lambda k: F.element_at(F.split(text, "<[PSM]>"), k)
    return F.when(F.col(form) == "psm", F.concat(part(2), part(4), part(3))).when(F.col(form) == "spm", F.concat(part(3), part(4), part(2))).otherwise(F.col(text))


def fill_middle_report(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged, with digests of the new and the restored text."""
    changed = fill_in_middle(read_table(spark, tables, "documents"))
    return changed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
