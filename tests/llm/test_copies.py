"""Near copies, repeated passages and repeated byte strings against plain versions."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from corpus import WORD, documents, frame

from nextbuy.llm import count_min
from nextbuy.llm.components import connected
from nextbuy.llm.near_copies import drop_near_copies, near_copies
from nextbuy.llm.repeated_bytes import without_repeated_bytes
from nextbuy.llm.repeated_passages import without_repeats
from nextbuy.session import run_folder


def groups_by_all_pairs(rows):
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4) if words else 0)}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_equal_all_pairs(spark, seed):
    rows = documents(seed)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(frame(spark, rows)).collect()}
    assert got == groups_by_all_pairs(rows)


def test_near_copies_store_no_texts(spark):
    runs = Path(run_folder(spark, "any")).parent
    before = set(runs.glob("*"))
    near_copies(frame(spark, documents(6))).collect()
    stored = [spark.read.parquet(str(folder)).columns for folder in set(runs.glob("*")) - before]
    assert stored and not any("text" in columns for columns in stored)


def test_rows_that_come_twice_change_no_group(spark):
    rows = documents(7)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(frame(spark, rows * 2)).collect()}
    assert got == groups_by_all_pairs(rows)


def test_rows_among_keys_miss_none_and_add_few(spark):
    found = count_min.rows_among(spark.range(50_000), "id", spark.range(0, 50_000, 50), 16)
    ids = {r["id"] for r in found.collect()}
    assert ids >= set(range(0, 50_000, 50)) and len(ids) < 3_000


@pytest.mark.parametrize("copies, bits", [(1, 22), (3, 18)])
def test_counts_of_a_sketch_add_up(spark, copies, bits):
    keys = np.repeat(np.arange(40_000, dtype=np.uint64), copies)
    shape = count_min.Shape(depth=1, bits=bits, most=255)
    got = count_min.counts(spark.range(4, numPartitions=2), lambda batch: iter([keys] * len(batch)), shape)
    want = np.minimum(4 * np.bincount(shape.cells(keys, 0), minlength=1 << bits), 255)
    assert (got == want).all()


def test_one_document_of_each_group_stays(spark):
    rows = documents(3)
    want = {doc for doc, (_, group) in groups_by_all_pairs(rows).items() if doc == group}
    kept = drop_near_copies(spark, frame(spark, rows), "")
    assert kept.columns == frame(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == want


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(10, 40)]
    star = [(100, k) for k in range(101, 130)]
    got = {r["node"]: r["component"] for r in connected(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()}
    assert got == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 130)}}


def test_repeated_passages_equal_a_scan(spark):
    rows = documents(4)
    first, want = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), doc) < doc:
                gone |= set(range(k, k + 13))
        want[doc] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in without_repeats(frame(spark, rows)).collect()}
    assert got == want and sum(w[2] for w in want.values())


def test_repeated_bytes_equal_a_scan(spark):
    rows = documents(5)
    texts = {doc: (text or "").encode() for doc, text, *_ in rows}
    seen = {}
    for text in texts.values():
        for k in range(len(text) - 399):
            seen[text[k : k + 400]] = seen.get(text[k : k + 400], 0) + 1
    want = {}
    for doc, text in texts.items():
        gone = set()
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone |= set(range(k, k + 400))
        want[doc] = (bytes(b for k, b in enumerate(text) if k not in gone), len(text), len(gone), sum(k - 1 not in gone for k in gone))
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in without_repeated_bytes(frame(spark, rows)).collect()}
    assert got == want and sum(w[2] for w in want.values())


@pytest.mark.parametrize("operator", [near_copies, without_repeats, without_repeated_bytes])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, [])).count() == 0
