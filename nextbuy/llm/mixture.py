"""Mix sources to target weights by apportioning equal blocks of words.

Each source's target is divided into blocks, and whole numbers of blocks are dealt out by highest
quotients (Sainte-Lague), first to the sources and then to the shards of each source. Within a
shard the documents lie end to end in a seeded order, cut into equal blocks, and the shard's quota
is taken from the front, starting over when it is longer than the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm.tables import free_name, kept, read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000
SEED = 17


def word_count(text: str) -> Column:
    """Words separated by space, tab, or line and page breaks; null texts have none."""
    gaps = F.regexp_replace(F.col(text), r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.regexp_replace(gaps, r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    The sources, by code point and null last, weigh ``weights`` in turn and share all words. A
    target stops at ``most`` times its source's size, and the rest is shared again by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Sources reach their cap in order of cap / weight. The first one whose cap is above its share
    # of what the earlier ones leave sets the share per weight for itself and all after it.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("share", share)
    level = F.max(F.when(F.col("cap") >= F.col("share") * F.col("weight"), F.col("share"))).over(whole)
    return sources.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def apportion(claims: DataFrame, group: list[str], key: list[str]) -> DataFrame:
    """Deal ``seats`` out to the rows of each group by highest quotients of ``claim``.

    A row's n-th seat has the quotient claim / (2n - 1); ties go to the first in order of ``key``.
    No row's seats are further from its fair share than the rounding of all rows can move them, so
    only quotients within that distance are ranked. ``key`` columns hold no nulls. Adds the column ``quota``.
    """
    rows = Window.partitionBy(*group, F.lit(0))
    fair = F.col("seats") * F.col("claim") / F.col("total")
    shift = fair * F.col("many") / (2 * F.greatest("seats", F.lit(1)))
    claims = claims.withColumns({"total": F.sum("claim").over(rows), "many": F.count("*").over(rows)})
    claims = claims.withColumns({
        "sure": F.when(F.col("claim") > 0, F.greatest(F.lit(0), F.floor(fair - shift) - 1)).otherwise(0).cast("long"),
        "top": F.when(F.col("claim") > 0, F.ceil(fair + shift) + 1).otherwise(0).cast("long"),
    })
    claims = claims.withColumn("left", F.col("seats") - F.sum("sure").over(rows))
    seat = claims.where("top > sure").withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("top"))))
    highest = Window.partitionBy(*group, F.lit(0)).orderBy((F.col("claim") / (2 * F.col("seat") - 1)).desc(), *key, "seat")
    won = seat.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= F.col("left")).groupBy(*key).agg(F.count("*").alias("won"))
    quota = F.col("sure") + F.coalesce("won", F.lit(0))
    return claims.join(won, key, "left").withColumn("quota", quota).drop("total", "many", "sure", "top", "left", "won")


def source_name() -> Column:
    """The source as a key without nulls."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def row_draw(seed: int) -> Column:
    """The place of a row in the draw, which also tells rows without a ``doc_id`` apart."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mixture(docs: DataFrame, block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of the source)
    ``taken``, at most three times ``size``, and ``draw`` (:func:`row_draw`). The same input and seed give the same mix. Null
    and empty texts have no words and give none; a null source is a source of its own.
    """
    sizes = kept(docs.select("doc_id", "source", word_count("text").alias("size"), row_draw(seed).alias("draw")), "sizes")
    targets = kept(source_targets(sizes), "targets")
    seats = F.round(F.sum("target").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / block)
    sources = apportion(targets.withColumns({"claim": F.col("target"), "seats": seats.cast("long"), "name": source_name()}), [], ["name"])
    sources = kept(sources.withColumn("shards", F.ceil(F.col("source_size") / shard_words)).select("name", "source_size", "target", "quota", "shards"), "sources")

    named = sizes.withColumn("name", source_name())
    dealt = named.join(sources, "name")
    dealt = dealt.withColumn("shard", F.pmod("draw", F.greatest("shards", F.lit(1))))
    shards = dealt.groupBy("name", "shard").agg(F.sum("size").alias("claim"), F.max("quota").alias("seats"))
    shards = apportion(shards, ["name"], ["name", "shard"])
    shards = shards.select("name", "shard", F.col("claim").alias("shard_size"), F.col("quota").alias("shard_quota"))
    ends = F.sum("size").over(Window.partitionBy("name", "shard").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("stop", ends).join(shards, ["name", "shard"])
    # The shard's blocks are as near to the wished length as whole blocks allow.
    blocks = F.greatest(F.round(F.col("shard_size") / block), F.lit(1))
    words = F.least(F.floor(F.col("shard_quota") * F.col("shard_size") / blocks), F.col("shard_size") * MOST_REPEATS)
    laps = F.floor(words / F.greatest("shard_size", F.lit(1)))
    rest = words - laps * F.col("shard_size")
    taken = laps * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("stop") - F.col("size"))))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "draw")


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents."""
    return mixture(read_table(spark, tables, "documents")).drop("source", "draw")


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the mix takes words from, with how many of each (``words_taken``).

    A taker reads a document's text from the start, and again from the start where it takes more
    words than the text has. Rows without a ``doc_id`` take part like all others.
    """
    draw = free_name(docs, "draw")
    taken = mixture(docs).where("taken > 0").groupBy(F.col("draw").alias(draw)).agg(F.max("taken").alias("words_taken"))
    return docs.drop("words_taken").withColumn(draw, row_draw(SEED)).join(taken, draw).drop(draw)
