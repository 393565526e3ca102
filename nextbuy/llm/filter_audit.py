"""Audit how text filters interact: what each removes, alone and after others, in every order.

Four filters look at a text alone; the fifth removes a text that a document with a smaller id also has.
The documents are processed as a stream of files. The stream's state holds the smallest id so far of
every text, in buckets of texts. When a smaller one arrives in a later batch, the document that had passed as the first
of its text is taken back from the counts and counted again as a copy. The counts are kept per part of the
corpus and per set of failed filters, and every order of the filters follows from these few numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nextbuy.llm.tables import read_table
from nextbuy.llm.words import Words, mix, non_space, text_blocks
from nextbuy.session import run_folder

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = b"#$%&*|"
BATCHES = 4
BUCKET_TEXTS = 5000
NO_ID = 2**63 - 1

GROUP = ["mask", "part", "good", "toxic"]
TEXT = ["text_a", "text_b"]  # two hashes that stand for a text
TEXT_ROWS = "bucket long, text_a long, text_b long, mask int, part string, good boolean, toxic boolean, low long, at_low long, many long"
CHANGES = "mask int, part string, good boolean, toxic boolean, change long"
FIRST_ROWS = "passing binary"


def failed_filters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The filters A to D that each text fails, as bits: fewer than 50 words; fewer than 65% of the words
    distinct; more than 5% capitals A-Z; any of ``#$%&*|``."""
    words = Words(data, offsets, non_space())
    many = words.counts()
    text = np.repeat(np.arange(len(many)), many)
    _, first = np.unique(mix(words.hashes() + mix(text.astype(np.uint64), 31)), return_index=True)
    distinct = np.bincount(text[first], minlength=len(many))
    within = lambda hit: np.diff(np.concatenate([[0], np.cumsum(hit)])[offsets])
    capitals = within((data >= ord("A")) & (data <= ord("Z")))
    symbols = within(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    fails = [many < 50, 100 * distinct < 65 * many, 100 * capitals > 5 * within(data & 0xC0 != 0x80), symbols > 0]
    return sum(fail.astype(np.int32) << k for k, fail in enumerate(fails))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch, "text"):
            yield pa.record_batch({**{c: rows[c] for c in ("doc_id", *TEXT, "part")}, "mask": failed_filters(data, offsets)})


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of a batch that share text, part and labels, with their smallest id."""
    for batch in batches:
        rows = pa.table(batch).group_by(["bucket", *TEXT, *GROUP, "low"], use_threads=False).aggregate([([], "count_all")])
        rows = rows.sort_by("low").group_by(["bucket", *TEXT, *GROUP], use_threads=False)
        rows = rows.aggregate([("low", "first"), ("count_all", "first"), ("count_all", "sum")])
        yield from rows.rename_columns(["bucket", *TEXT, *GROUP, "low", "at_low", "many"]).to_batches()


def _recount(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts when rows of a bucket of texts arrive.

    The state holds the rows that pass as the first of their text: those with its smallest id.
    """
    arrived = pd.concat(frames)
    columns = [*TEXT, *GROUP, "low", "at_low"]
    passed = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else arrived[columns][:0]
    rows = pd.concat([passed, arrived[columns]])
    passing = rows[rows["low"] == rows.groupby(TEXT)["low"].transform("min")]
    passing = passing.groupby([*TEXT, *GROUP, "low"], as_index=False)["at_low"].sum()
    table = pa.Table.from_pandas(passing, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    # Every row is counted as a copy at first; passing rows are moved to their own filters, former ones back.
    changes = [arrived[GROUP].assign(mask=arrived["mask"] | COPY, change=arrived["many"])]
    for sign, moved in ((-1, passed), (1, passing)):
        changes.append(moved[GROUP].assign(change=sign * moved["at_low"]))
        changes.append(moved[GROUP].assign(mask=moved["mask"] | COPY, change=-sign * moved["at_low"]))
    yield pd.concat(changes).groupby(GROUP, as_index=False)["change"].sum()


def audit_stream(stream: DataFrame, labels: DataFrame, output: str, buckets: int) -> StreamingQuery:
    """Keep the counts in ``output`` current while documents (doc_id, text, source) stream in.

    Null texts are empty, and a null source is the part "". A document is good or toxic if any of its
    ``labels`` (doc_id, quality, toxic) says so. Rows that repeat the smallest id of a text all count as
    its first; rows without an id count as later than all others. The query ends when all files are read
    and goes on from its saved progress when started again, with the same number of ``buckets`` of texts. The
    state takes about 60 bytes a text, in executor memory or where the session's state store keeps it.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stream.select(
        F.col("doc_id").cast("long").alias("doc_id"), *(F.xxhash64(F.lit(k), text).alias(c) for k, c in enumerate(TEXT)),
        F.coalesce("source", F.lit("")).alias("part"), "text",
    ).mapInArrow(_judged, "doc_id long, text_a long, text_b long, part string, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    rows = judged.join(marks.where("doc_id is not null"), "doc_id", "left").select(
        F.pmod("text_a", F.lit(buckets)).alias("bucket"), *TEXT, "mask", "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("low"),
    )
    changes = rows.mapInArrow(_combined, TEXT_ROWS).groupBy("bucket").applyInPandasWithState(
        _recount, CHANGES, FIRST_ROWS, "update", GroupStateTimeout.NoTimeout
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*GROUP).agg(F.sum("change").alias("change")).where("change <> 0")
        sums.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, "counts", f"batch={batch_id}"))

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", os.path.join(output, "progress"))
    return writer.trigger(availableNow=True).foreachBatch(add).start()


def interactions(counts: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, from counts per part and failed filters.

    ``counts`` has the columns of :data:`CHANGES`. Per part, ``filter_order`` and ``step``: the documents
    ``kept`` after the step, ``removed`` at it, ``redundant`` (they fail its filter but went earlier),
    ``unique_fails`` (they fail this filter alone), ``good_lost`` and ``toxic_lost`` (of the removed), and
    ``shapley``, all removals by the filter summed over all orders.
    """
    many = F.sum("change")
    sets = counts.groupBy("part", "mask").agg(
        many.alias("many"), F.sum(F.when(F.col("good"), F.col("change")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("change")).otherwise(0)).alias("toxic"),
    )
    # A step's result depends only on its filter and on which filters came before it.
    size = len(FILTERS)
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, k + 1, 1 << FILTERS.index(order[k]), sum(1 << FILTERS.index(f) for f in order[:k])) for order in orders for k in range(size)]
    cases = sorted({step[2:] for step in steps})
    case = F.explode(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in cases)))
    each = sets.select("*", case.alias("case")).select("part", "mask", "many", "good", "toxic", "case.*")
    fails, earlier = "mask & own <> 0", "mask & before <> 0"
    measures = {
        "kept": f"IF(mask & (own | before) = 0, many, 0)",
        "removed": f"IF({fails} AND NOT {earlier}, many, 0)",
        "redundant": f"IF({fails} AND {earlier}, many, 0)",
        "unique_fails": "IF(mask = own, many, 0)",
        "good_lost": f"IF({fails} AND NOT {earlier}, good, 0)",
        "toxic_lost": f"IF({fails} AND NOT {earlier}, toxic, 0)",
        # A document that fails m filters is removed by each of them in one order out of m.
        "shapley": f"IF({fails}, many * {len(orders)} div bit_count(mask), 0)",
    }
    results = each.groupBy("part", "own", "before").agg(*(F.sum(F.expr(e)).cast("long").alias(name) for name, e in measures.items()))
    plan = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    return results.join(F.broadcast(plan), ["own", "before"]).select("part", "filter_order", "step", *measures)


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, output: str, batches: int = BATCHES) -> DataFrame:
    """The interactions of all filters over the Parquet documents at ``path``, read in about ``batches`` steps."""
    documents = spark.read.parquet(path)
    wanted = [f for f in documents.schema if f.name in ("doc_id", "text", "source")]
    files = len(documents.inputFiles())
    # The star lets a stream take a single file as well as a folder.
    folder, name = os.path.split(path)
    stream = spark.readStream.schema(T.StructType(wanted)).option("maxFilesPerTrigger", max(1, -(-files // batches)))
    buckets = documents.count() // BUCKET_TEXTS + 1
    query = audit_stream(stream.parquet(os.path.join(folder, name + "*")), labels, output, buckets)
    query.awaitTermination()
    counts = spark.read.schema(CHANGES).parquet(os.path.join(output, "counts"))
    return interactions(counts)


def filter_audit_report(spark: SparkSession, tables: str) -> DataFrame:
    """The interactions of all filters over all documents."""
    path = os.path.join(tables, "documents.parquet")
    return audit_filters(spark, path, read_table(spark, tables, "labels"), run_folder(spark, "filter-audit"))
