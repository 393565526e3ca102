"""Token files: exact round trips, and their order and contents against plain encoding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from corpus import documents, frame
from tokenizers import Tokenizer

from nextbuy.llm import token_files
from nextbuy.llm.token_files import Chunk, PieceEncoder, chunk, read_documents, token_file_report, write_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain(path):
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    return lambda text: known.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3000])
def test_blocks_give_back_every_id(size):
    draw = np.random.default_rng(size)
    for ids in (draw.integers(0, 50000, size), np.where(draw.random(size) < 0.05, 2**32 - 1, draw.integers(7, 9, size)), np.full(size, 3)):
        part = Chunk(np.frombuffer(chunk(np.array([4]), np.array([size]), ids.astype(np.uint32)) + b"\n", np.uint8), 0)
        assert (part.ids(0, size) == ids).all()
        for start, stop in ((0, size // 2), (size // 3, size), (size // 2, size // 2)):
            assert (part.ids(start, stop) == ids[start:stop]).all()


def test_rare_large_ids_do_not_widen_a_block():
    ids = np.full(2560, 5, np.uint32)
    ids[::100] = 50000
    assert len(chunk(np.array([1]), np.array([2560]), ids)) < 500


def test_pieces_encode_like_whole_texts(tokenizer, monkeypatch):
    draw = random.Random(2)
    spaces = " \t\n\x0b\x0c\r\x1c" + "".join(map(chr, (0x85, 0xA0, 0x2003, 0x2028, 0x3000, 0x200B)))
    texts = ["".join(draw.choice(spaces + "ab'st1.é日") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts += [" ".join("".join(draw.choices("aeinrst" + "".join(map(chr, range(0xC0, 0x100))), k=6)) + draw.choice(["", ".", "',&", "'s"]) for _ in range(2000))]
    texts += ["<|endoftext|> x<|endoftext|>", "it's  'tis", "w" * 3000, " " * 300]
    whole = plain(tokenizer)
    monkeypatch.setattr(token_files, "KNOWN_PIECES", 40)
    known = PieceEncoder(tokenizer)
    for some in (texts[:3], ["", *texts, ""], texts[100:110]):
        data = np.frombuffer("".join(some).encode(), np.uint8)
        ids, sizes = known.encode(data, np.cumsum([0, *(len(t.encode()) for t in some)]))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [whole(t) for t in some]


def expected(rows, encode):
    start, out = 0, []
    for doc_id, text in rows:
        ids = [*encode(text), 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_documents_in_order(spark, scratch, tokenizer):
    rows = documents(5)
    write_tokens(frame(spark, rows), f"{scratch}/tokens", tokenizer, file_bytes=3000)
    assert len([f for f in os.listdir(f"{scratch}/tokens") if f.startswith("part-")]) > 3
    got = [tuple(r) for r in read_documents(spark, f"{scratch}/tokens").orderBy("start").collect()]
    assert got == expected([r[:2] for r in rows], plain(tokenizer))


def test_repeated_and_missing_ids_stay(spark, scratch, tokenizer):
    rows = [(7, "b b"), (7, "b b"), (None, "first"), (-3, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    write_tokens(docs, f"{scratch}/tokens", tokenizer)
    got = [tuple(r) for r in read_documents(spark, f"{scratch}/tokens").orderBy("start").collect()]
    assert got == expected([(None, "first"), (-3, None), (7, "b b"), (7, "b b"), (9, "")], plain(tokenizer))
    write_tokens(docs.limit(0), f"{scratch}/none", tokenizer)
    assert read_documents(spark, f"{scratch}/none").count() == 0


def test_report_covers_all_documents(spark, scratch, tokenizer):
    frame(spark, documents(6)).write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in token_file_report(spark, scratch).orderBy("start").collect()]
    assert got == expected([r[:2] for r in documents(6)], plain(tokenizer))
