"""The filter audit against a plain version, with files that arrive in an order that forces retractions."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest
from corpus import documents, frame

from nextbuy.llm.filter_audit import audit_filters, audit_stream, filter_audit_report, interactions, CHANGES

LABELS = [(0, 1, 0), (1, 0, 1), (2, 1, 1), (3, 1, None), (None, 1, 1), (5, None, 1), (5, 1, 0), (999, 1, 1)]


def plain_version(rows, labels=LABELS):
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", 2**63), 2**63 - 1 if doc_id is None else doc_id)
    docs = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        fails += "E" * (first[text] < (2**63 - 1 if doc_id is None else doc_id))
        own = [(q, t) for d, q, t in labels if d is not None and d == doc_id]
        docs.append((source or "", fails, any(q == 1 for q, _ in own), any(t == 1 for _, t in own)))
    want, removals = {}, defaultdict(int)
    for order in map("".join, permutations("ABCDE")):
        for k, own in enumerate(order):
            for part in {d[0] for d in docs}:
                mine = [(f, g, t, any(e in f for e in order[:k])) for p, f, g, t in docs if p == part]
                removed = [d for d in mine if own in d[0] and not d[3]]
                removals[part, own] += len(removed)
                want[part, order, k + 1] = (
                    sum(own not in f and not early for f, _, _, early in mine), len(removed),
                    sum(own in f and early for f, _, _, early in mine), sum(f == own for f, *_ in mine),
                    sum(d[1] for d in removed), sum(d[2] for d in removed),
                )
    return {key: (*values, removals[key[0], key[1][key[2] - 1]]) for key, values in want.items()}


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[:3] for r in rows})
    return {r[:3]: r[3:] for r in rows}


@pytest.fixture()
def rows():
    extra = [(100, "UP # " * 60, "s1"), (101, "UP # " * 60, None), (101, "UP # " * 60, "s2"), (None, "UP # " * 60, "s1"), (None, "alone", "s1"), (102, "one", "s9")]
    return [(r[0], r[1], r[3]) for r in documents(8)] + extra


def test_smaller_ids_in_later_files_take_back_earlier_firsts(spark, scratch, rows):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    # The highest ids arrive first, one file for each batch, and the query stops and goes on halfway.
    latest_first = sorted(rows, key=lambda r: -(r[0] if r[0] is not None else 1000))
    step = -(-len(rows) // 6)
    for k in range(6):
        part = latest_first[k * step : (k + 1) * step]
        spark.createDataFrame(part, "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(f"{scratch}/documents")
        if k in (2, 5):
            stream = spark.readStream.schema("doc_id long, text string, source string").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/documents")
            query = audit_stream(stream, labels, f"{scratch}/audit", buckets=3)
            query.awaitTermination()
            seen = latest_first[: (k + 1) * step]
            assert result(interactions(spark.read.schema(CHANGES).parquet(f"{scratch}/audit/counts"))) == plain_version(seen)


def test_report_reads_files_and_folders(spark, scratch, rows):
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    full = [(d, t, "en", s, 0, "clash") for d, t, s in rows]
    frame(spark, full).withColumnRenamed("lang", "mask").write.parquet(f"{scratch}/documents.parquet")
    assert result(filter_audit_report(spark, scratch)) == plain_version(rows)


def test_no_documents_give_no_rows(spark, scratch):
    frame(spark, []).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark, f"{scratch}/documents.parquet", labels, f"{scratch}/audit").count() == 0
