"""Small made-up corpora and plain versions of the operators to compare with."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words_taken string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def documents(seed: int = 1) -> list[tuple]:
    """Originals, exact and edited copies, a shared passage, and odd texts."""
    draw = random.Random(seed)
    texts: list[str | None] = []
    passage = " ".join(sentence(draw, 90))
    for k in range(12):
        words = sentence(draw, 120)
        texts.append(" ".join(words))
        if k % 3 == 0:
            for edits in (0, 1, 2, 6):
                copy = list(words)
                for _ in range(edits):
                    copy[draw.randrange(len(copy))] = "edited" + str(draw.random())
                texts.append("  ".join(copy).upper() if edits == 1 else " ".join(copy))
        if k % 4 == 1:
            texts.append(" ".join([*sentence(draw, 40), passage, *sentence(draw, 40)]))
    texts += [None, "", " \n\t ", "one", "one", "three short words", "café über 日本", "same " * 300, "x" * 3000]
    draw.shuffle(texts)
    return [(k, t, "en", f"s{k % 4}" if k % 9 else None, len(t or ""), "clash") for k, t in enumerate(texts)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
