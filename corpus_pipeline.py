"""Prepare a corpus for training: quality, near copies, benchmark text, secrets, and source mix.

Every stage takes (session, documents, tables folder) and returns the documents it keeps. Each
result is written and read again before the next stage, so a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.llm.benchmark_overlap import drop_contaminated
from nextbuy.llm.line_quality import drop_low_quality
from nextbuy.llm.mixture import mixed
from nextbuy.llm.near_copies import drop_near_copies
from nextbuy.llm.secrets import redact_secrets
from nextbuy.llm.tables import kept, read_table

STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the tables folder after all stages, with ``words_taken`` by the mix."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
