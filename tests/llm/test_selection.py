"""Benchmark overlap, secrets, language, quality and source mix on small made-up corpora."""

from __future__ import annotations

import base64
import json
import random
import re
from pathlib import Path

import numpy as np
from corpus import documents, frame, sentence
from pyspark.sql import functions as F

from nextbuy.llm.benchmark_overlap import benchmark_overlap, covered
from nextbuy.llm.language import fit_filters, identify
from nextbuy.llm.line_quality import LineModel, drop_low_quality, fit_quality, quality
from nextbuy.llm.mixture import apportion, mixed, mixture
from nextbuy.llm.secrets import KINDS, find_secrets, redact_secrets


def test_benchmark_words_are_found_in_place(spark):
    draw = random.Random(66)
    item, short = sentence(draw, 25), ["alpha", "beta"]
    rows = documents(6)
    rows += [(900, " ".join(["x", *item[3:15], "y"]).upper(), "en", "s", 0, ""), (901, "Alpha, beta; alpha beta", "en", "s", 0, ""), (902, " ".join(item[:9]), "en", "s", 0, "")]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "...")], "item_id long, text string")
    for index_words in (10, 1000):
        hits = benchmark_overlap(frame(spark, rows), items, index_words=index_words).withColumn("n", covered("spans"))
        got = {r["doc_id"]: (r["n_words"], r["n"], r["items"]) for r in hits.where("n > 0").collect()}
        assert got == {900: (14, 12, ["1"]), 901: (4, 4, ["2"])}


def test_known_secrets_and_random_tokens(spark):
    # All credentials here are made up for the test.
    draw = random.Random(7)
    token = lambda: base64.b64encode(draw.randbytes(36)).decode()
    texts = [f"café note {token()} end" for _ in range(60)] + ["plain " + "k1" * 20, None, "", 'API_KEY: "abcd1234efgh"', "token=short", "id AKIA" + "Z9" * 8, "f" * 40]
    rows = [(k, t, "en", "s", len(t or ""), "") for k, t in enumerate(texts)]
    got = {r["doc_id"]: [(KINDS[s["kind"]], texts[r["doc_id"]][s["start"] : s["stop"]]) for s in r["secrets"]] for r in find_secrets(frame(spark, rows)).collect()}
    assert sum(got[k] == [("random", texts[k].split()[2])] for k in range(60)) >= 45
    assert got[60] == got[61] == got[62] == got[64] == []
    assert got[63] == [("assign", 'API_KEY: "abcd1234efgh')] and got[65] == [("access", "AKIA" + "Z9" * 8)] and got[66] == [("hex", "f" * 40)]
    clean = {r["doc_id"]: r for r in redact_secrets(spark, frame(spark, rows), "").collect()}
    assert clean[63]["text"] == '[secret]"' and clean[63]["n_chars"] == 9 and clean[60]["text"] == texts[60] and clean[61]["text"] is None


def test_a_single_random_token_is_found(spark):
    # All tokens here are made up for the test; each is the only one of its encoding and length.
    draw = random.Random(12)
    alphabets = ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz", "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))]
    tokens = ["".join(draw.choice(letters) for _ in range(40)) for letters in alphabets]
    ordinary = ["manylinux2014_compatible", "/usr/lib/python3/dist-packages", "test_config6_failure_message", "sha256withrsaencryption"]
    texts = [f"note {t} end" for t in tokens + ordinary]
    for docs in ([(k, t, "en", "s", 0, "") for k, t in enumerate(texts)], [(3, texts[3], "en", "s", 0, "")]):
        got = {r["doc_id"]: [(s["start"], KINDS[s["kind"]], s["stop"]) for s in r["secrets"]] for r in find_secrets(frame(spark, docs)).collect()}
        assert got == {k: [(5, "random", 45)] if k < 4 else [] for k, *_ in docs}


def test_languages_are_told_apart(spark):
    draw = random.Random(8)
    speak = lambda letters, n: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(k, speak("abcd" if k % 2 else "efgh", 60), "one" if k % 2 else "two", "s", 0, "") for k in range(80)]
    model = fit_filters(frame(spark, rows[:60]))
    asked = rows[60:] + [(k, t, None, None, 0, "") for k, t in enumerate([None, "", "12 - 34!", "A"], 900)]
    got = {r["doc_id"]: r["lang_pred"] for r in identify(frame(spark, asked), model).collect()}
    assert all(got[k] == lang for k, _, lang, *_ in rows[60:])
    assert [got[k] for k in (900, 901, 902)] == ["und"] * 3 and got[903] in ("one", "two")
    assert identify(frame(spark, []), fit_filters(frame(spark, []))).count() == 0


def test_text_without_letters_has_no_language(spark):
    rows = [(k, "« 12 » abcd" if k % 2 else "efgh", "one" if k % 2 else "two", "s", 0, "") for k in range(40)]
    asked = [(1, "« 12 »", None, None, 0, ""), (2, "« abcd »", None, None, 0, "")]
    got = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in identify(frame(spark, asked), fit_filters(frame(spark, rows))).collect()}
    assert got == {1: ("und", False), 2: ("one", True)}


def test_line_chances_equal_enumeration():
    draw = np.random.default_rng(1)
    model = LineModel(draw.normal(size=4), draw.normal(size=(2, 2)), np.array([1.0, 0.0]))
    lines, text_at = draw.normal(size=(7, 3)), np.array([0, 4, 4, 7])
    got, links = model.chances(lines, text_at)
    lean, total_links = lines @ model.weights[:-1] + model.weights[-1], np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        good, whole = np.zeros(b - a), 0.0
        pairs = np.zeros((2, 2))
        for code in range(2 ** (b - a)):
            labels = [(code >> k) & 1 for k in range(b - a)]
            weight = np.exp(sum(lean[a + k] * (y - 0.5) for k, y in enumerate(labels)) + sum(model.links[x, y] for x, y in zip(labels, labels[1:])))
            whole += weight
            good += weight * np.array(labels)
            for x, y in zip(labels, labels[1:]):
                pairs[x, y] += weight
        assert np.allclose(got[a:b], good / whole)
        total_links += pairs / whole
    assert np.allclose(links, total_links)


def test_quality_separates_held_out_documents(spark):
    draw = random.Random(9)
    good = lambda: ".\n".join(" ".join(sentence(draw, 12)) for _ in range(4))
    bad = lambda: good() + "\n" + "\n".join(" ".join(w + "$$%" for w in sentence(draw, 12)) for _ in range(5))
    rows = [(k, bad() if k % 4 == 0 else good(), "en", "s", 0, "") for k in range(160)] + [(900, None, None, None, 0, ""), (901, "\n\n", None, None, 0, "")]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(100)] + [(900, None)], "doc_id long, quality int")
    got = {r["doc_id"]: (r["predicted"], r["score"]) for r in quality(frame(spark, rows), fit_quality(labels, frame(spark, rows))).collect()}
    assert all(got[k][0] == int(k % 4 > 0) for k in range(100, 160))
    assert got[900] == got[901] == (0, 0.0)


def test_rows_without_an_id_are_judged_by_their_text(spark, scratch):
    draw = random.Random(13)
    good = lambda: ".\n".join(" ".join(sentence(draw, 12)) for _ in range(4))
    bad = lambda: "\n".join(" ".join(w + "$$%" for w in sentence(draw, 12)) for _ in range(5))
    rows = [(k if k < 80 else None, bad() if k % 4 == 0 else good(), "en", "s", 0, "") for k in range(88)]
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(80)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    left = drop_low_quality(spark, frame(spark, rows), scratch)
    wanted = {r[1] for k, r in enumerate(rows) if k >= 80 and k % 4}
    assert {r["text"] for r in left.where("doc_id is null").collect()} == wanted
    assert {r["text"] for r in mixed(spark, left, scratch).where("doc_id is null").collect()} == wanted


def test_seats_go_to_the_highest_quotients(spark):
    claims = {"a": 53000.0, "b": 24000.0, "c": 23000.0, "d": 0.0, "e": 40.0}
    for seats in (0, 1, 7, 100):
        won = dict.fromkeys(claims, 0)
        for _ in range(seats):
            won[max(claims, key=lambda k: (claims[k] / (2 * won[k] + 1), [-ord(c) for c in k]))] += 1
        rows = spark.createDataFrame([(k, v, seats) for k, v in claims.items()], "name string, claim double, seats long")
        assert {r["name"]: r["quota"] for r in apportion(rows, [], ["name"]).collect()} == won


def test_mix_meets_targets_and_repeats(spark):
    rows = [r for r in documents(10) for _ in range(1)]
    docs = frame(spark, rows)
    got = {r["doc_id"]: r.asDict() for r in mixture(docs, block=4, shard_words=500).collect()}
    assert got == {r["doc_id"]: r.asDict() for r in mixture(docs.repartition(5), block=4, shard_words=500).collect()}
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", rows[k][1] or "")) and r["taken"] <= 3 * r["size"] for k, r in got.items())
    for source in {r["source"] for r in got.values()}:
        own = [r for r in got.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 12
    assert abs(sum({r["source"]: r["target"] for r in got.values()}.values()) - sum(r["size"] for r in got.values())) < 1e-6
    assert mixture(frame(spark, [])).count() == 0
    assert docs.select(F.count("*")).first()[0] == len(got)


def test_few_ordinary_tokens_pass_for_random(spark):
    # The random tokens are made up for the test; the ordinary ones are names and paths in Python's library.
    files = sorted(Path(json.__file__).parent.parent.glob("*.py"))
    names = {t for f in files for t in re.findall("[A-Za-z0-9+/_=-]{20,}", f.read_text("utf-8", "ignore")) if re.search("[0-9]", t) and re.search("[A-Za-z]", t)}
    ordinary = sorted(t for t in names if not re.fullmatch("[0-9a-f]+|[0-9A-F]+", t))
    draw = random.Random(4)
    letters = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))
    secret = ["".join(draw.choice(letters) for _ in range(n)) for n in range(20, 60) for _ in range(5)]
    rows = [(k, f"see {t} here", "en", "s", 0, "") for k, t in enumerate(ordinary + secret)]
    found = {r["doc_id"] for r in find_secrets(frame(spark, rows)).where("size(secrets) > 0").collect()}
    assert len(ordinary) > 100 and sum(k < len(ordinary) for k in found) <= 0.02 * len(ordinary)
    assert sum(k >= len(ordinary) for k in found) >= 0.93 * len(secret)


def test_a_text_full_of_random_tokens(spark):
    # The tokens are made up for the test, like those of a lock file.
    draw = random.Random(9)
    tokens = [base64.b64encode(draw.randbytes(24)).decode() for _ in range(10_000)]
    [row] = find_secrets(frame(spark, [(1, "\n".join(tokens), "en", "s", 0, "")])).collect()
    spans = [(s["start"], s["stop"]) for s in row["secrets"]]
    assert set(spans) <= {(33 * k, 33 * k + 32) for k in range(10_000)} and len(spans) > 9_500
