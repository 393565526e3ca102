"""Fill-in-middle texts against a plain version, and the rank index on its own."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from corpus import documents, frame

from nextbuy.llm.fill_middle import fill_in_middle, fill_middle_report, fit_ranks, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKS = ("<P>", "<S>", "<M>")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    spm = draws[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_texts_are_cut_as_by_the_plain_version(spark):
    draw = random.Random(3)
    texts = [r[1] for r in documents(3)] + ["a <P> b", "<S><M>", "< P > <", " lead", "tail \n", "\x0b\x0c", "é" * 40 + " ü", "a" * 5000 + " b " * 900]
    texts += ["".join(draw.choice("ab<P>SM é\n\t日") for _ in range(60)) for _ in range(150)]
    texts += [" ".join(draw.choice(["x", "a" * 300, "b" * 40]) for _ in range(4000))]
    rows = [(k, t, "en", "s", 0, "") for k, t in enumerate(texts)] + [(None, "no id", "en", "s", 0, ""), (5, "again 5", "en", "s", 0, "")]
    got = fill_in_middle(frame(spark, rows)).withColumn("before", restored()).collect()
    want = [(r[0], *plain_version(r[0], r[1]), r[1] or "") for r in rows]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame(spark, [])).count() == 0


def test_rank_index_is_exact_within_its_error():
    draw = np.random.default_rng(5)
    sizes = [1, 2, 700, 1, 5000]
    steps = [np.concatenate([[0], np.cumsum(draw.integers(1, 2 + 400 * (draw.random(n - 1) < 0.02)))]) for n in sizes]
    ends, text_at = np.concatenate(steps), np.cumsum(sizes) - sizes
    for error in (0, 9, 127, 1000):
        index = fit_ranks(ends, text_at, error)
        assert np.abs(index.corrections.astype(int)).max() <= error
        for text, places in enumerate(steps):
            ranks = np.arange(len(places))
            assert (index.places(np.full(len(ranks), text), ranks) == places).all()
    assert len(fit_ranks(ends, text_at, 1000).first) < 40 < len(fit_ranks(ends, text_at, 9).first)


def test_report_holds_digests_of_both_texts(spark, scratch):
    rows = documents(4)
    frame(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    want = {r[0]: (*plain_version(r[0], r[1])[:4], sha(plain_version(r[0], r[1])[4]), sha(r[1])) for r in rows}
    assert {r[0]: tuple(r)[1:] for r in fill_middle_report(spark, scratch).collect()} == want
