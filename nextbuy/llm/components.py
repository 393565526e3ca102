"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.tables import kept


def connected(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node id it is connected to (``node``, ``component``).

    ``links`` has columns ``a`` and ``b``, in either direction, repeats allowed. In every round
    each node joins the neighbour that comes first in a random order, and links are redrawn
    between the joined nodes. A fixed share of the nodes goes each time, so the number of rounds
    grows with the logarithm of the longest chain.
    """
    links = kept(links.where("a <> b").select("a", "b").distinct(), "links")
    joined = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda c: F.struct(F.xxhash64(c), F.col(c).alias("id"))
        parents = kept(
            both.groupBy("a").agg(F.min(ranked("b")).alias("next")).select(F.col("a").alias("node"), F.least(F.struct(F.xxhash64("a"), F.col("a").alias("id")), F.col("next"))["id"].alias("parent")),
            "parents",
        )
        joined.append(parents)
        moved = links.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b")
        links = kept(moved.where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.pop()
    while joined:
        later = roots.toDF("parent", "root")
        roots = joined.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
    roots = kept(roots, "roots")
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest, "parent").select("node", "component")
