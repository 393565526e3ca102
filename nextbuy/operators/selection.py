"""The final selection: the model's picks, the last-day cart rule and the target restriction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["user_id", "item_id"]


def threshold_filter(scored: DataFrame, threshold: float) -> DataFrame:
    """Candidates whose score reaches the threshold (equality passes)."""
    return scored.where(F.col("score") >= F.lit(float(threshold)))


def cart_rescue(candidates: DataFrame) -> DataFrame:
    """Candidates carted on the window's last day, whatever their score or purchases."""
    return candidates.where(F.col("last_day_cart_cnt") > 0)


def merge_selections(model_hits: DataFrame, rescued: DataFrame) -> DataFrame:
    """Pairs in either selection, each once."""
    return model_hits.select(*PAIR).unionByName(rescued.select(*PAIR)).dropDuplicates(PAIR)


def restrict_to_targets(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep pairs whose item is a target. A semi join never multiplies rows."""
    return pairs.join(items.select("item_id"), "item_id", "left_semi")


def score_or_cart(scored: DataFrame, threshold: float) -> DataFrame:
    """Pairs with ``score >= threshold`` or a last-day cart.

    The candidates of one prediction window hold each pair once, so the OR filter yields
    distinct pairs without a separate de-duplication shuffle.
    """
    chosen = scored.where((F.col("score") >= F.lit(float(threshold))) | (F.col("last_day_cart_cnt") > 0))
    return chosen.select(*PAIR)


def hybrid_select(scored: DataFrame, threshold: float, items: DataFrame) -> DataFrame:
    """Pairs with ``score >= threshold`` or a last-day cart, whose item is a target."""
    return restrict_to_targets(score_or_cart(scored, threshold), items).select(*PAIR)


def selection_counts(scored: DataFrame, threshold: float, catalog: DataFrame) -> DataFrame:
    """Pairs passing the score rule, the cart rule, and the final target-restricted selection."""
    model = F.col("score") >= F.lit(float(threshold))
    rescue = F.col("last_day_cart_cnt") > 0
    flagged = scored.join(catalog.select("item_id", F.lit(True).alias("_target")), "item_id", "left")
    return flagged.agg(
        F.count_if(model).alias("model_cnt"),
        F.count_if(rescue).alias("rescue_cnt"),
        F.count_if((model | rescue) & F.col("_target").isNotNull()).alias("final_cnt"),
    )


def submission_f1(picks: DataFrame, bought: DataFrame) -> DataFrame:
    """Precision, recall and F1 of picked pairs against the pairs actually bought.

    Both inputs hold distinct pairs. One grouped pass over their union counts the hits, so
    neither side is joined to the other.
    """
    tagged = picks.select(*PAIR, F.lit(1).alias("_picked"), F.lit(0).alias("_bought")).unionByName(
        bought.select(*PAIR, F.lit(0).alias("_picked"), F.lit(1).alias("_bought"))
    )
    per_pair = tagged.groupBy(*PAIR).agg(F.max("_picked").alias("p"), F.max("_bought").alias("b"))
    counts = per_pair.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("picked"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bought"),
        F.count_if((F.col("p") == 1) & (F.col("b") == 1)).alias("hits"),
    )
    return counts.select(
        "picked",
        "bought",
        "hits",
        F.when(F.col("picked") > 0, F.col("hits") / F.col("picked")).alias("precision"),
        F.when(F.col("bought") > 0, F.col("hits") / F.col("bought")).alias("recall"),
        F.when(F.col("picked") + F.col("bought") > 0, F.lit(2.0) * F.col("hits") / (F.col("picked") + F.col("bought")))
        .otherwise(F.lit(0.0))
        .alias("f1"),
    )


def compare_pairs(sides: dict[str, DataFrame]) -> DataFrame:
    """Each distinct pair of two selections with where it was found: ``both``, or the name of the only one.

    Grouping the union takes missing identifiers as equal, which a join on them would not.
    """
    first, second = sides
    tagged = sides[first].select(*PAIR, F.lit(first).alias("found_in")).unionByName(
        sides[second].select(*PAIR, F.lit(second).alias("found_in"))
    )
    low, high = F.min("found_in"), F.max("found_in")
    return tagged.groupBy(*PAIR).agg(F.when(low == high, low).otherwise("both").alias("found_in"))
