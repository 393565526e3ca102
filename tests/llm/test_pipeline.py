"""The whole corpus pipeline on a small made-up folder, with column names that its stages use themselves."""

from __future__ import annotations

import random

import pytest
from corpus import sentence

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, draw int, key string, line_score int"


@pytest.fixture()
def folder(spark, scratch):
    def write(texts):
        rows = [(k, t, "en", f"s{(k or 0) % 2}", len(t or ""), "x", 1, "y", 2) for k, t in texts]
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
        labels = [(k, int(k % 4 > 0), 0) for k in range(80)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([("i", ITEM)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


ITEM = " ".join(sentence(random.Random(5), 30))


def test_every_stage_takes_effect(spark, folder):
    draw = random.Random(21)
    good = lambda: ".\n".join(" ".join(sentence(draw, 12)) for _ in range(4))
    bad = lambda: "\n".join(" ".join(w + "$$%" for w in sentence(draw, 12)) for _ in range(5))
    texts = [(k, good() if k % 4 else bad()) for k in range(80)]
    secret = 'password = "made-up-for-this-test-1"'
    texts += [(100, texts[1][1]), (101, texts[2][1] + " more"), (102, good() + ".\n" + ITEM), (None, good() + ".\n" + ITEM), (103, good() + ".\n" + secret), (104, None), (105, "")]
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder(texts)).collect()}
    assert set(got) <= {k for k in range(80) if k % 4} | {103} and len(got) >= 30
    assert all("made-up-for-this-test" not in r["text"] for r in got.values())
    assert all((r["score"], r["draw"], r["key"], r["line_score"]) == ("x", 1, "y", 2) and r["words_taken"] > 0 for r in got.values())


def test_an_empty_corpus_stays_empty(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
