"""Nearest neighbours against a scan of all vectors."""

from __future__ import annotations

import numpy as np

from nextbuy.llm.nearest import nearest


def test_recall_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 12)).astype(np.float32)
    vectors[100:200] = vectors[5]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 20 = 0"), count=10, shard_vectors=400).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(got) == list(range(0, 900, 20))
    hits = 0
    for query, ids in got.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(900), -scores))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(got)


def test_no_vectors_give_no_neighbours(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(table, table).count() == 0
