"""Identify the language of texts with Bloom filters of characteristic letter sequences.

One table of bit masks holds the filters of all languages, one bit each, so a single look-up
returns every language that has a sequence. A text goes to the language with most of its
sequences, after subtracting what each filter would match by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm.tables import read_table
from nextbuy.llm.words import text_blocks

TEXTS_PER_LANGUAGE = 500
FEWEST_SHARE = 0.01
LEAST_OF_HIGHEST = 0.25
SLOTS_PER_GRAM = 8
FACTORS = (0x9E3779B1, 0x85EBCA6B)
LETTERS = np.array([chr(b).isalpha() or b >= 0x80 for b in range(128)] + [True] * 128)


def letter_grams(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows in blocks, with the 4-byte sequences of their lower-cased texts and their offsets.

    Everything but letters counts as a space, and every text has one in front and behind.
    """
    as_letter = np.where(LETTERS, np.arange(256), 0x20).astype(np.uint8)
    text = pc.utf8_lower(rows.column("text").cast(pa.large_string()).fill_null(""))
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(none, text, none, space)
    lowered = rows.set_column(rows.schema.get_field_index("text"), "text", padded)
    for block, data, offsets in text_blocks(lowered, "text"):
        data = as_letter[data].astype(np.uint32)
        grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        lengths = np.maximum(np.diff(offsets) - 3, 0)
        inside = np.ones(len(grams), bool)
        for k in range(1, 4):
            ends = offsets[1:] - k
            inside[ends[ends < len(grams)]] = False
        yield block, grams[inside], np.append(0, np.cumsum(lengths))


@dataclass
class LanguageFilters:
    names: list[str]
    masks: np.ndarray  # one row of 64-bit masks per slot
    by_chance: np.ndarray

    @classmethod
    def of(cls, names: list[str], grams: np.ndarray, language: np.ndarray) -> LanguageFilters:
        """Filters for the given (gram, language) pairs; ``names`` has the most common one first."""
        bits = max(10, int(SLOTS_PER_GRAM * len(np.unique(grams))).bit_length())
        masks = np.zeros((1 << bits, len(names) // 64 + 1), np.uint64)
        filters = cls(names, masks, np.zeros(len(names)))
        for slots in filters.slots(grams):
            np.bitwise_or.at(masks, (slots, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        for k in range(len(names)):
            filters.by_chance[k] = np.mean(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) ** len(FACTORS)
        return filters

    def slots(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint32(32 - (len(self.masks).bit_length() - 1))
        return [(grams ^ grams >> np.uint32(15)) * np.uint32(f) >> shift for f in FACTORS]

    def matches(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language: the sequences found, less those expected by chance."""
        first, second = self.slots(grams)
        found = np.zeros((len(offsets) - 1, len(self.names)))
        many = np.diff(offsets)
        some = many > 0
        for part in range(self.masks.shape[1] if len(grams) else 0):
            both = self.masks[first, part] & self.masks[second, part]
            for k in range(64 * part, min(64 * part + 64, len(self.names))):
                has = (both >> np.uint64(k % 64)).astype(np.uint8) & 1
                found[some, k] = np.add.reduceat(has, offsets[:-1][some], dtype=np.int64)
        return np.maximum(found - many[:, None] * self.by_chance, 0) / (1 - self.by_chance)


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, grams, offsets in letter_grams(batch):
            own = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch({
                "lang": rows["lang"].take(pa.array(np.repeat(np.arange(len(rows)), [len(x) for x in own]))),
                "gram": np.concatenate(own).astype(np.int64),
            })


def fit_filters(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Learn filters from ``labelled`` (doc_id, text, lang), about ``per_language`` texts of each.

    A sequence belongs to a language if at least 1% of its texts have it, and at least a quarter
    of the highest such share in any language.
    """
    texts = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    names = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not names:
        return LanguageFilters.of([], np.empty(0, np.uint32), np.empty(0, np.int64))
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(n, k, min(1.0, per_language / sizes[n]), min(sizes[n], per_language)) for k, n in enumerate(names)], "lang string, language int, share double, texts int")
    drawn = texts.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    grams = drawn.select("text", "lang").mapInArrow(_text_grams, "lang string, gram long").groupBy("lang", "gram").count()
    grams = grams.join(F.broadcast(shares), "lang").withColumn("rate", F.col("count") / F.col("texts")).where(F.col("rate") >= FEWEST_SHARE)
    highest = F.max("rate").over(Window.partitionBy("gram"))
    rows = grams.withColumn("highest", highest).where(F.col("rate") >= LEAST_OF_HIGHEST * F.col("highest")).select("gram", "language").toPandas()
    return LanguageFilters.of(names, rows["gram"].to_numpy(np.int64).astype(np.uint32), rows["language"].to_numpy(np.int64))


def _predict(filters):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageFilters = filters.value
        names = np.array([*model.names, "und"], object)
        for batch in batches:
            for rows, grams, offsets in letter_grams(batch):
                found = np.hstack([model.matches(grams, offsets), np.zeros((len(rows), 1))])
                best = found.argmax(axis=1)
                score = found[np.arange(len(rows)), best] / np.maximum(found.sum(axis=1), 1e-9)
                silent = ~pc.match_substring_regex(rows["text"].fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
                best[silent], score[silent] = len(model.names), 0
                yield pa.record_batch({"doc_id": rows["doc_id"], "lang_pred": pa.array(names[best], pa.string()), "score": np.clip(score, 0, 1)})

    return predict


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text): ``lang_pred`` and ``score``, 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0. Texts whose sequences no
    filter knows get the language with most training texts, also with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(filters)
    return docs.select("doc_id", "text").mapInArrow(_predict(sent), f"doc_id {kind}, lang_pred string, score double")


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
