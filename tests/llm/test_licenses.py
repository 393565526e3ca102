"""License texts and notices inside longer documents."""

from __future__ import annotations

import random

from corpus import frame, sentence

from nextbuy.llm.licenses import NOTICES, find_licenses, known_texts


def test_licenses_are_found_anywhere_in_a_text(spark):
    draw = random.Random(5)
    whole = {name: text for name, text in known_texts() if (name, text) not in NOTICES}
    around = lambda text, before: " ".join([*sentence(draw, before), text, *sentence(draw, 700)])
    texts = [around(notice, 37 * k) for k, (_, notice) in enumerate(NOTICES)]
    wanted = [[name] for name, _ in NOTICES]
    edited = whole["MIT"].split()
    edited[10] = edited[90] = "changed"
    texts += [around(whole["MIT"], 5001), around("\n".join(edited).upper(), 333), around(" ".join(edited[:80]), 50)]
    wanted += [["MIT"], ["MIT"], []]
    texts += [around(whole["BSD-3-Clause"], 999), around("GNU General Public License, version 1", 9), None, "", "MIT", "under the MIT License"]
    wanted += [["BSD-3-Clause"], [], [], [], [], ["MIT"]]
    rows = [(k, t, "en", "s", 0, "") for k, t in enumerate(texts)]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(frame(spark, rows)).collect()}
    assert got == dict(enumerate(wanted))


def test_whole_license_texts_name_themselves(spark):
    whole = [(name, text) for name, text in known_texts() if (name, text) not in NOTICES]
    rows = [(k, text, "en", "s", 0, "") for k, (_, text) in enumerate(whole)]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(frame(spark, rows), whole).collect()}
    assert got == {k: [name] for k, (name, _) in enumerate(whole)}
