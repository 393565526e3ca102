"""Encode texts to token ids and keep the ids in compact binary files.

A file is a run of chunks, each holding whole documents in the order of their ids. The ids of a chunk are
cut into blocks of 256 values packed by a patched frame of reference: the block's smallest id is
subtracted, the differences are packed at a width that fits most of them, and the few that need more
bits stand in a list of exceptions. A chunk says where each block starts, so that any range of ids
can be read without the rest.

Layout of a chunk, little-endian: the mark ``TOKENS01``; documents, blocks and bytes of packed blocks
(uint64 each); per document its id (int64) and its number of ids (uint64); the start of every block
(uint64); the blocks. A block is its smallest id (uint32), width and number of exceptions (uint8
each), ``width`` bit planes of 32 bytes, the places of the exceptions (uint8 each) and their differences
(uint32 each). One line feed follows each chunk.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextbuy.llm.tables import kept, read_table
from nextbuy.llm.words import Words, non_space, text_blocks
from nextbuy.session import run_folder

END_ID = 2
MARK = b"TOKENS01"
BLOCK = 256
FITTING = 0.9  # share of a block's differences that its width must fit
HEAD = 6
NO_ID = -(2**63)
FILE_BYTES = 64 << 20

# UTF-8 bytes, as one number, of the white space beyond ASCII that the tokenizer's own split knows.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
KNOWN_PIECES = 1 << 18

# The tokenizer's own split makes two parts of such a piece, a Latin word and the symbols after it, so they can
# go straight to its merges, which name every byte by a visible letter.
PLAIN_WORD = re.compile(r"( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-/:-@\[-`{-~]*)")
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def byte_names(part: str) -> str:
    """The letters that stand for the bytes of ``part`` in the tokenizer's merges."""
    if part.isascii():
        return part.replace(" ", chr(BYTE_NAMES[32]))
    return part.encode().decode("latin-1").translate(BYTE_NAMES)


def piece_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids: before white space that follows another character.

    No token reaches over such a place. The ends of the texts are among the places.
    """
    ends = Words(data, offsets, non_space()).ends
    last = [data[np.maximum(ends - k, 0)].astype(np.int64) << (8 * k - 8) for k in (1, 2, 3)]
    wide = np.isin(last[0] + last[1], WIDE_SPACES) | np.isin(sum(last), WIDE_SPACES)
    places = np.sort(np.concatenate([ends[~wide], offsets[1:]]), kind="stable")
    return places[np.diff(places, prepend=0) > 0]


class PieceEncoder:
    """Encodes each distinct piece of the texts (a word with the space before it) once, and remembers it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:  # pieces not asked for again are forgotten next time
            self.older, self.known = self.known, {}
        missing = [piece for piece in pieces if piece not in self.known]
        new = [piece for piece in missing if piece not in self.older]
        self.known.update((piece, self.older[piece]) for piece in missing if piece in self.older)
        model, others = self.tokenizer.model, []
        for piece in new:
            if word := PLAIN_WORD.fullmatch(piece):
                ids = [token.id for part in word.groups() if part for token in model.tokenize(byte_names(part))]
                self.known[piece] = pack_ids(f"<{len(ids)}I", *ids)
            else:
                others.append(piece)
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = pack_ids(f"<{len(found)}I", *found.ids)
        return [self.known[piece] for piece in pieces]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        ends = piece_ends(data, offsets)
        buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(ends), buffers).dictionary_encode()
        found = self._ids_of(pieces.dictionary.to_pylist())
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        each = pieces.indices.to_numpy()
        many = sizes[each]
        before = np.concatenate([[0], np.cumsum(many)])
        at = np.arange(before[-1]) + np.repeat((np.cumsum(sizes) - sizes)[each] - before[:-1], many)
        return np.frombuffer(b"".join(found), "<u4")[at], np.diff(before[np.searchsorted(ends, offsets, "right")])


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, whatever tasks it runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every core its own task
    return PieceEncoder(path)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed blocks of ``ids`` end to end, and where each starts."""
    count = -(-len(ids) // BLOCK)
    values = np.pad(ids, (0, count * BLOCK - len(ids)), "edge").reshape(count, BLOCK) if count else np.empty((0, BLOCK), np.uint32)
    low = values.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    rest = values - low[:, None]
    most = int(np.ceil(FITTING * BLOCK)) - 1
    width = np.ceil(np.log2(np.partition(rest, most, axis=1)[:, most] + 1.0)).astype(np.int64)
    extra = rest.astype(np.uint64) >> width[:, None].astype(np.uint64) > 0
    extras = extra.sum(axis=1)
    sizes = HEAD + width * (BLOCK // 8) + 5 * extras
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = width, extras
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        for plane in range(bits):
            at = starts[rows] + HEAD + plane * (BLOCK // 8)
            out[at[:, None] + np.arange(BLOCK // 8)] = np.packbits((rest[rows] >> np.uint32(plane)) & 1 == 1, axis=1)
    block, place = np.nonzero(extra)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(extras) - extras, extras)
    lists = starts[block] + HEAD + width[block] * (BLOCK // 8)
    out[lists + nth] = place
    out[(lists + extras[block] + 4 * nth)[:, None] + np.arange(4)] = rest[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, starts


def unpack(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks of ``packed`` that begin at ``starts``, all 256 of each."""
    low = np.ascontiguousarray(packed[starts[:, None] + np.arange(4)]).view("<u4").ravel()
    width, extras = packed[starts + 4].astype(np.int64), packed[starts + 5].astype(np.int64)
    rest = np.zeros((len(starts), BLOCK), np.uint32)
    for bits in np.unique(width):
        rows = np.flatnonzero(width == bits)
        part = np.zeros((len(rows), BLOCK), np.uint32)
        for plane in range(bits):
            at = starts[rows] + HEAD + plane * (BLOCK // 8)
            part |= np.unpackbits(packed[at[:, None] + np.arange(BLOCK // 8)], axis=1).astype(np.uint32) << np.uint32(plane)
        rest[rows] = part
    block = np.repeat(np.arange(len(starts)), extras)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(extras) - extras, extras)
    lists = starts[block] + HEAD + width[block] * (BLOCK // 8)
    exceptions = packed[(lists + extras[block] + 4 * nth)[:, None] + np.arange(4)]
    rest[block, packed[lists + nth]] = np.ascontiguousarray(exceptions).view("<u4").ravel()
    return (rest + low[:, None]).ravel()


def chunk(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one chunk for documents whose ``ids`` stand end to end."""
    packed, starts = pack(ids)
    head = np.array([len(doc_ids), len(starts), len(packed)], "<u8")
    return b"".join([MARK, head.tobytes(), doc_ids.astype("<i8").tobytes(), sizes.astype("<u8").tobytes(), starts.astype("<u8").tobytes(), packed.tobytes()])


class Chunk:
    """One chunk of a file's bytes, from position ``at`` on; ``stop`` is where the next one starts."""

    def __init__(self, content: np.ndarray, at: int):
        if content[at : at + 8].tobytes() != MARK:
            raise ValueError("not a token file")
        take = lambda start, many, kind: np.frombuffer(content[start : start + 8 * many].tobytes(), kind)
        docs, blocks, size = take(at + 8, 3, "<u8").tolist()
        at += 32
        self.doc_ids, self.sizes = take(at, docs, "<i8"), take(at + 8 * docs, docs, "<u8").astype(np.int64)
        self.starts = take(at + 16 * docs, blocks, "<u8").astype(np.int64)
        at += 16 * docs + 8 * blocks
        self.packed, self.stop = content[at : at + size], at + size + 1

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` of the chunk, from their own blocks alone."""
        first = start // BLOCK
        return unpack(self.packed, self.starts[first : -(-stop // BLOCK)])[start - first * BLOCK : stop - first * BLOCK]


def chunks(content: np.ndarray) -> Iterator[Chunk]:
    at = 0
    while at + len(MARK) < len(content):  # a file without documents may hold a lone line feed
        yield (part := Chunk(content, at))
        at = part.stop


def _encoded(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                ids, sizes = known.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                doc_ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
                yield pa.record_batch({"chunk": pa.array([chunk(doc_ids, sizes + 1, ids)], pa.binary())})

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Encode the texts of ``docs`` (doc_id, text) into token files in the new folder ``path``.

    The files, by their numbers, hold the documents in ascending ``doc_id`` order, each followed by
    ``end_id``. Null and empty texts have no other id. Rows that repeat a ``doc_id`` all stay, ordered
    by a hash of their texts, and rows without one come first. ``tokenizer`` is a file of the tokenizers
    library for byte-level BPE without a normalizer, readable on every node. A file holds about ``file_bytes`` of text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(size // file_bytes + 1, *order).sortWithinPartitions(*order)
    encoded = sorted_texts.mapInArrow(_encoded(tokenizer, end_id), "chunk binary")
    # Spark's text files hold the bytes of each value as they are, and a lost task's file is written again.
    encoded.select(F.col("chunk").cast("string")).write.text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["path"].to_pylist(), batch["content"]):
            before = 0
            for part in chunks(np.frombuffer(content.as_buffer(), np.uint8)):
                ids = part.ids(0, int(part.sizes.sum())).astype("<u4")
                ends = np.cumsum(part.sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - part.sizes).tolist(), ends.tolist())]
                yield pa.record_batch({
                    "path": pa.array([name] * len(ends), pa.string()),
                    "doc_id": pa.array(part.doc_ids, mask=part.doc_ids == NO_ID),
                    "before": before + ends - part.sizes, "n_tokens": part.sizes, "ids_crc32": pa.array(sums, pa.int64()),
                })
                before += int(ends[-1])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files in ``path``, as read back from them.

    Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (its end id
    included) and ``ids_crc32`` (CRC-32 of its ids as little-endian uint32 values).
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = kept(files.mapInArrow(_documents, "path string, doc_id long, before long, n_tokens long, ids_crc32 long"), "token-documents")
    sizes = rows.groupBy("path").agg(F.sum("n_tokens").alias("size"))
    # One row for each file.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    earlier = F.sum("size").over(Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("path", F.coalesce(earlier, F.lit(0)).alias("first"))
    return rows.join(starts, "path").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and say what the files hold of each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_folder(spark, "tokens")
    write_tokens(read_table(spark, tables, "documents"), path, tokenizer)
    return read_documents(spark, path)
