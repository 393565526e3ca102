"""Group documents whose sets of word n-grams overlap by at least a given Jaccard similarity.

An exact similarity join with prefix filters under several global token orders. Two sets can only
reach the similarity if they share a token among the first few of each, under *every* order of
all tokens; the candidates of the orders are intersected, and the pairs left are compared whole.
All orders put frequent tokens last, by one count sketch over all documents and then by length
(short words are common words), and differ in how they order the tokens that are left equal. The
sketch only shapes the orders, so its errors cost time and never a link. A second sketch, of all prefix
tokens, never understates how often one occurs, so tokens that it finds once are dropped before the
shuffle. Both sketches grow with the corpus, up to what every task can hold. A pair is dropped where
the tokens after its first shared one are too few to reach the similarity.

Copies come in large groups, whose pairs are never listed. First every document is compared
with one leader, the one it shares most tokens with, which already connects most groups; after
that only pairs from different components are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm import count_min
from nextbuy.llm.components import connected
from nextbuy.llm.tables import kept, read_table
from nextbuy.llm.words import Words, grams, lowered, mix, non_space, text_blocks

WORDS = 5
PERCENT = 75
ORDERS = {1: 3, 2: 2}  # seed of each order and its steps per doubling of a token's count
MEAN_LETTERS = (3, 4, 5.5)
COUNT_BITS = (22, 26)  # least and most of both sketches; the most takes 64 MB, or 128 MB for repeats
REPEAT_BITS = (22, 29)
ID_BITS = (20, 29)  # of the sets of documents whose texts a step needs; the most takes 64 MB


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text; a shorter text is one shingle.

    A shingle's top two bits tell how short its words are: 0 for the longest, 3 for the shortest.
    """
    words = Words(data, offsets, non_space())
    hashes = words.hashes(lowered())
    letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    shortness = 3 - np.digitize((letters[size:] - letters[:-size]) / size, MEAN_LETTERS).astype(np.uint64)
    all_grams = grams(hashes, size) >> np.uint64(2) | shortness << np.uint64(62)
    out = []
    for a, b in zip(words.text_at[:-1].tolist(), words.text_at[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(all_grams[a : b - size + 1]))
        else:
            out.append(grams(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out


def _set_summaries(size: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                sums = [np.array([mix(s, k).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for k in (11, 12)]
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "mark_a": pa.array(sums[0]), "mark_b": pa.array(sums[1]),
                })

    return summarise


def _shingles_of(size: int):
    def shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_blocks(batch, "text"):
            yield np.concatenate(shingle_sets(data, offsets, size))

    return shingles


@dataclass(frozen=True)
class Sketches:
    """What is known of all shingles: about how often each occurs, and which prefix tokens may repeat."""

    shape: count_min.Shape
    counts: Broadcast
    repeat_shape: count_min.Shape | None = None
    repeats: Broadcast | None = None


def sketch_bits(keys: float, bits: tuple[int, int]) -> int:
    """Bits of a sketch that gives every key a cell, within the least and most of ``bits``."""
    return int(np.clip(np.ceil(np.log2(max(keys, 1))), *bits))


def fit_sketches(texts: DataFrame, shingles: int, documents: int, size: int, percent: int) -> Sketches:
    """Sketches for ``texts`` with about this many ``shingles``, broadcast to all tasks."""
    send = texts.sparkSession.sparkContext.broadcast
    shape = count_min.Shape(depth=1, bits=sketch_bits(shingles / 8, COUNT_BITS), most=255)
    found = Sketches(shape, send(count_min.counts(texts, _shingles_of(size), shape)))
    prefixes = shingles * (100 - percent) / 100 + documents
    repeat_shape = count_min.Shape(depth=2, bits=sketch_bits(2 * prefixes, REPEAT_BITS), most=2)
    repeats = count_min.repeated_cells(texts, _prefix_tokens(found, size, percent), repeat_shape)
    return replace(found, repeat_shape=repeat_shape, repeats=send(repeats))


def prefix(tokens: np.ndarray, sketches: Sketches, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set, in one global order, of which a similar set must share one."""
    many = len(tokens) + (-percent * len(tokens) // 100) + 1
    seen = sketches.counts.value[sketches.shape.cells(tokens, 0)]
    rank = (ORDERS[order] * np.log2(seen + 1.0)).astype(np.uint64) << np.uint64(58) | tokens >> np.uint64(62) << np.uint64(56)
    return tokens[np.argsort(rank | mix(tokens, 20 + order) >> np.uint64(8))[:many]]


def _prefix_tokens(sketches: Sketches, size: int, percent: int):
    """The prefix tokens of each text under any order, each once."""

    def tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_blocks(batch, "text"):
            sets = [s for s in shingle_sets(data, offsets, size) if len(s)]
            yield np.concatenate([np.empty(0, np.uint64), *(np.unique(np.concatenate([prefix(s, sketches, k, percent) for k in ORDERS])) for s in sets)])

    return tokens


def prefix_rows(sets: list[np.ndarray], sketches: Sketches, order: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All prefix tokens that may occur in another prefix, with the number of their set and their place in it."""
    prefixes = [prefix(s, sketches, order, percent) if len(s) else s for s in sets]
    many = np.array([len(p) for p in prefixes])
    tokens = np.concatenate(prefixes)
    keep = count_min.maybe_repeated(sketches.repeats.value, sketches.repeat_shape, tokens)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(many) - many, many)
    return tokens[keep].view(np.int64), np.repeat(np.arange(len(sets)), many)[keep], place[keep]


def _leaders(sketches: Sketches, size: int, percent: int):
    """Rows of all prefix tokens with their set's size and their place in it. Of the documents that
    share a token within a block of texts only one keeps its row, the one with fewest rarer tokens,
    as the original of edited copies has. The others give one row for each such ``leader``, with the number of tokens through which they may be similar to it."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                tokens, owner, place = prefix_rows(sets, sketches, 1, percent)
                doc = rows["doc_id"].to_numpy(zero_copy_only=False)[owner]
                n = np.array([len(s) for s in sets], np.int64)[owner]
                order = np.lexsort((doc, place, tokens))
                tokens, doc, n, place = tokens[order], doc[order], n[order], place[order]
                first = np.ones(len(tokens), bool)
                first[1:] = tokens[1:] != tokens[:-1]
                head = np.flatnonzero(first)[np.cumsum(first) - 1]
                likely = (100 + percent) * np.minimum(n - place, n[head] - place[head]) >= percent * (n + n[head])
                rest = np.flatnonzero(~first & (doc != doc[head]))
                pairs, at = np.unique(np.stack([doc[rest], doc[head[rest]]]), axis=1, return_inverse=True)
                yield pa.record_batch({
                    "token": tokens[first], "doc_id": doc[first], "n": n[first], "place": place[first],
                    "leader": pa.nulls(first.sum(), pa.int64()), "likely": pa.nulls(first.sum(), pa.int64()),
                })
                yield pa.record_batch({
                    "token": mix((pairs[0] * 31 + pairs[1]).view(np.uint64), 3).view(np.int64), "doc_id": pairs[0],
                    "n": pa.nulls(len(pairs[0]), pa.int64()), "place": pa.nulls(len(pairs[0]), pa.int64()), "leader": pairs[1],
                    "likely": np.bincount(at.ravel(), likely[rest], len(pairs[0])).astype(np.int64),
                })

    return lead


def _component_rows(sketches: Sketches, size: int, percent: int):
    """Rows of the prefix tokens under every order, each text read once for all of them."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                many = np.array([len(s) for s in sets], np.int32)
                for order in ORDERS:
                    token, owner, place = prefix_rows(sets, sketches, order, percent)
                    yield pa.record_batch({
                        "token_order": pa.array(np.full(len(token), order, np.int32)), "token": token,
                        "doc_id": rows["doc_id"].to_numpy(zero_copy_only=False)[owner],
                        "component": rows["component"].to_numpy(zero_copy_only=False)[owner],
                        "n_shingles": many[owner], "place": place.astype(np.int32),
                    })

    return tokens


def _similar(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text_a"):
                left = shingle_sets(data, offsets, size)
                right = [s for _, d, o in text_blocks(rows, "text_b") for s in shingle_sets(d, o, size)]
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
                either = np.array([len(x) + len(y) for x, y in zip(left, right)]) - both
                yield rows.select(["a", "b"]).filter(pa.array((100 * both >= percent * either) & (both > 0)))

    return compare


def similar_pairs(pairs: DataFrame, texts: DataFrame, bits: int, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity, compared on their whole sets.

    Only texts of the pairs are moved, found with ``2**bits`` cells.
    """
    texts = count_min.rows_among(texts, "doc_id", pairs.select(F.explode(F.array("a", "b"))), bits)
    whole = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    whole = whole.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return whole.select("a", "b", "text_a", "text_b").mapInArrow(_similar(size, percent), "a long, b long")


def near_copies(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. Null, empty and blank texts have no shingles and stay alone. ``doc_id``
    must be an integer; rows without one are left out, and rows repeating a ``doc_id`` give one
    row, for the largest of their sets.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = kept(texts.mapInArrow(_set_summaries(size), "doc_id long, n_shingles long, mark_a long, mark_b long"), "sets")
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("n_shingles", "mark_a", "mark_b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = kept(filled.join(classes.where("first <> last"), ["n_shingles", "mark_a", "mark_b"]).where("doc_id <> first").select("doc_id", "first"), "copies")
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()
    sketches = fit_sketches(texts.select("text"), *total, size, percent)

    led = texts.mapInArrow(_leaders(sketches, size, percent), "token long, doc_id long, n long, place long, leader long, likely long")
    head = F.min(F.when(F.col("leader").isNull(), F.struct("place", "doc_id", "n"))).over(Window.partitionBy("token"))
    led = led.withColumn("head", head).selectExpr(
        "doc_id", "coalesce(leader, head.doc_id) AS leader",
        f"coalesce(likely, int({100 + percent} * least(n - place, head.n - head.place) >= {percent} * (n + head.n))) AS likely",
    )
    led = kept(led.where("doc_id <> leader").groupBy("doc_id", "leader").agg(F.sum("likely").alias("likely")), "leaders")
    best = led.where("likely > 0").groupBy("doc_id").agg(F.max(F.struct("likely", "leader"))["leader"].alias("leader"))
    pairs = best.select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    for side in ("a", "b"):
        pairs = pairs.join(copies.toDF(side, "first"), side, "left").withColumn(side, F.coalesce("first", side)).drop("first")
    pairs = kept(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "leader-pairs")
    sharing = led.select(F.explode(F.array("doc_id", "leader")).alias("doc_id")).distinct().join(copies, "doc_id", "left_anti")
    if not sets.groupBy("doc_id").count().where("count > 1").isEmpty():
        texts = kept(texts.dropDuplicates(["doc_id"]), "texts")
    bits = sketch_bits(8 * total[1], ID_BITS)
    links = kept(similar_pairs(pairs, texts, bits, size, percent), "leader-links")
    groups = connected(links).toDF("doc_id", "component")

    members = kept(sharing.join(groups, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component")), "members")
    labelled = count_min.rows_among(texts, "doc_id", members.select("doc_id"), bits).join(members, "doc_id")
    candidates = pairs_of_orders(labelled, sketches, size, percent).join(pairs, ["a", "b"], "left_anti")
    more = similar_pairs(kept(candidates, "candidates"), texts, bits, size, percent)
    ends = connected(links.unionAll(more).unionAll(copies.toDF("a", "b"))).toDF("doc_id", "component_id")
    rows = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return rows.join(ends, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def pairs_of_orders(labelled: DataFrame, sketches: Sketches, size: int, percent: int) -> DataFrame:
    """Pairs from different components that share a prefix token under every order."""
    schema = "token_order int, token long, doc_id long, component long, n_shingles int, place int"
    rows = labelled.mapInArrow(_component_rows(sketches, size, percent), schema)
    token = Window.partitionBy("token_order", "token")
    rows = rows.withColumns({"low": F.min("component").over(token), "high": F.max("component").over(token)})
    rows = kept(rows.where("low <> high").drop("low", "high"), "prefixes")
    found = None
    for order in ORDERS:
        own = rows.where(F.col("token_order") == order).drop("token_order")
        left, right = (own.toDF("token", side, f"component_{side}", f"n_{side}", f"place_{side}") for side in "ab")
        pairs = left.join(right, "token").where(
            f"a < b and component_a <> component_b and "
            f"{100 + percent} * least(n_a - place_a, n_b - place_b) >= {percent} * (n_a + n_b)"
        ).select("a", "b").distinct()
        found = pairs if found is None else found.join(pairs, ["a", "b"], "left_semi")
    return found


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(read_table(spark, tables, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; others go."""
    extra = near_copies(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
