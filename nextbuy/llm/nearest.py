"""Approximate nearest neighbours by inner product over pruned neighbour graphs.

The distinct vectors are dealt into shards of bounded size. In each, vectors join a directed graph
in batches: a greedy search from the centre proposes neighbours, and relaxed distance pruning keeps
those that are not closer to a kept neighbour than to the vector itself. Queries search every shard
with a beam, and the shards' nearest are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm.tables import kept, read_table

NEAREST = 20
SHARD_VECTORS = 16_384
QUERY_BLOCK = 4096
DEGREE = 32
BUILD_BEAM = 80
BEAM = 160
EXPANDED = 4
RELAXED = 1.2
BATCH = 512


@dataclass
class Graph:
    """Vectors of one shard and the neighbours of each, -1 where there are fewer."""

    vectors: np.ndarray
    links: np.ndarray
    centre: int

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The places of about the ``beam`` nearest vectors of each query, nearest first."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors)), np.int16)
        seen[:, self.centre] = 1
        found = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        found[:, 0], near[:, 0] = self.centre, queries @ self.vectors[self.centre]
        done = found < 0
        while not done.all():
            pick = np.argsort(done, axis=1, kind="stable")[:, :EXPANDED]
            open_ = ~done[rows, pick]
            done[rows, pick] = True
            next_ = np.where(open_[:, :, None], self.links[found[rows, pick]], -1).reshape(len(queries), -1)
            row, column = np.nonzero((next_ >= 0) & (seen[rows, next_] == 0))
            place = next_[row, column]
            seen[row, place] = column + 1
            once = seen[row, place] == column + 1  # a vector that several neighbours name counts once
            row, column, place = row[once], column[once], place[once]
            more = np.full(next_.shape, -np.inf, np.float32)
            more[row, column] = np.einsum("ij,ij->i", queries[row], self.vectors[place])
            near = np.hstack([near, more])
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            near = near[rows, best]
            found = np.hstack([found, next_])[rows, best]
            done = np.hstack([done, np.zeros(next_.shape, bool)])[rows, best] | np.isinf(near)
            found[np.isinf(near)] = -1
        return found

    def prune(self, places: np.ndarray, choices: np.ndarray, radius: float) -> np.ndarray:
        """Up to ``DEGREE`` neighbours for each place among its choices (-1: none)."""
        choices = np.where(choices == places[:, None], -1, choices)
        ordered = np.sort(choices, axis=1)
        ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
        others = self.vectors[ordered]
        apart = radius - np.matmul(others, self.vectors[places][:, :, None])[:, :, 0]
        between = radius - np.matmul(others, others.transpose(0, 2, 1))
        apart[ordered < 0] = np.inf
        rows = np.arange(len(places))
        out = np.full((len(places), DEGREE), -1)
        left = apart.copy()
        for k in range(DEGREE):
            best = left.argmin(axis=1)
            some = np.isfinite(left[rows, best])
            if not some.any():
                break
            out[some, k] = ordered[rows, best][some]
            left[RELAXED**2 * between[rows, best] <= apart] = np.inf
            left[rows, best] = np.inf
        return out


def build_graph(vectors: np.ndarray) -> Graph:
    """Join all vectors to a graph. An added component gives all of them the same length, so that
    the largest inner product is also the shortest distance."""
    lengths = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    radius = lengths.max()
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(radius - lengths, 0))]).astype(np.float32)
    graph = Graph(lifted, np.full((len(lifted), 2 * DEGREE), -1), int((lifted @ lifted.mean(axis=0)).argmax()))
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    order = order[order != graph.centre]
    at = 0
    while at < len(order):
        new = order[at : at + min(BATCH, at + 1)]
        at += len(new)
        near = graph.prune(new, graph.search(lifted[new], BUILD_BEAM), radius)
        graph.links[new, :DEGREE] = near
        source, column = np.nonzero(near >= 0)
        target, source = near[source, column], new[source]
        order_ = np.lexsort((-np.einsum("ij,ij->i", lifted[source], lifted[target]), target))
        target, source = target[order_], source[order_]
        held, first, many = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, many)
        back = np.full((len(held), 2 * DEGREE), -1)
        fits = nth < 2 * DEGREE
        back[np.repeat(np.arange(len(held)), many)[fits], nth[fits]] = source[fits]
        room = (graph.links[held] >= 0).sum(axis=1)
        full = room + many > 2 * DEGREE
        for k in range(0, full.sum(), BATCH):
            some = held[full][k : k + BATCH]
            graph.links[some, :DEGREE] = graph.prune(some, np.hstack([graph.links[some], back[full][k : k + BATCH]]), radius)
            graph.links[some, DEGREE:] = -1
        free = ~np.repeat(full, many)
        graph.links[target[free], (np.repeat(room, many) + nth)[free]] = source[free]
    return graph


def _build(rows: pa.Table) -> pa.Table:
    vectors = np.stack(rows["embedding"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)).astype(np.float32)
    graph = build_graph(vectors)
    ids = rows["ids"].combine_chunks()
    return pa.table({
        "dims": rows["dims"][:1], "shard": rows["shard"][:1], "centre": [graph.centre],
        "vectors": pa.array([vectors.tobytes()], pa.binary()), "links": pa.array([graph.links.astype(np.int32).tobytes()], pa.binary()),
        "ids": pa.array([ids.flatten().to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "ids_at": pa.array([np.append(0, np.cumsum(ids.value_lengths().to_numpy())).astype(np.int64).tobytes()], pa.binary()),
    })


def _search(nearest: int, beam: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if index.num_rows and queries.num_rows:
            shard = index.to_pylist()[0]
            vectors = np.frombuffer(shard["vectors"], np.float32).reshape(-1, shard["dims"])
            lengths = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
            links = np.frombuffer(shard["links"], np.int32).reshape(len(vectors), -1)
            graph = Graph(np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32), links, shard["centre"])
            ids, ids_at = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["ids_at"], np.int64)
            wanted = queries["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, shard["dims"])
            names = queries["vec_id"].to_numpy()
            for at in range(0, len(wanted), BATCH):
                part = wanted[at : at + BATCH]
                found = graph.search(np.column_stack([part, np.zeros(len(part))]).astype(np.float32), beam)
                score = np.einsum("ij,ikj->ik", part.astype(np.float64), vectors[found].astype(np.float64))
                for name, places, scores in zip(names[at : at + BATCH], found, score):
                    places, scores = places[places >= 0], scores[places >= 0]
                    many = ids_at[places + 1] - ids_at[places]
                    each = np.repeat(scores, many)
                    vec = ids[np.arange(len(each)) - np.repeat(np.cumsum(many) - many - ids_at[places], many)]
                    best = np.lexsort((vec, -each))
                    best = best[vec[best] != name][:nearest]
                    out["query_id"].append(np.full(len(best), name))
                    out["vec_id"].append(vec[best])
                    out["score"].append(each[best])
        return pa.table({k: np.concatenate([*v, np.empty(0, np.float64 if k == "score" else np.int64)]) for k, v in out.items()})

    return search


def usable(vector: str) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEAREST, shard_vectors: int = SHARD_VECTORS, beam: int = BEAM) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query, but for the query itself.

    Both tables hold ``vec_id`` (an integer, without repeats) and ``embedding`` (an array of
    numbers). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id. Vectors that are null, zero or hold null or non-finite components take no part,
    and vectors meet only those with as many dimensions.

    Equal vectors share one place in the graph, which keeps their ``count + 1`` smallest ids: no
    query can need more of them.
    """
    shape = lambda df: df.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), F.size("embedding").alias("dims"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = shape(vectors).withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= count + 1)
    distinct = kept(distinct.groupBy("dims", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = distinct.groupBy("dims").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    dealt = distinct.join(F.broadcast(shards), "dims").withColumn("shard", F.pmod(F.xxhash64("embedding"), "shards")).drop("shards")
    index = kept(
        dealt.groupBy("dims", "shard").applyInArrow(_build, "dims int, shard long, centre long, vectors binary, links binary, ids binary, ids_at binary"), "graphs"
    )
    asked = kept(shape(queries), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks))).join(F.broadcast(shards), "dims")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).drop("shards")
    key = ["dims", "shard", "block"]
    found = index.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(_search(count, max(beam, count + 1)), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
