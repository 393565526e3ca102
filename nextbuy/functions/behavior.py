"""Column expressions over behaviour codes, identifiers and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nextbuy.config import BEHAVIOR_WEIGHTS, BUY, CART, FAVOURITE, VIEW


def as_text(c: Column | str) -> Column:
    """Decimal text of an identifier (ids are opaque keys; text only where a text key is needed)."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def flag(code: int, behavior: Column | None = None) -> Column:
    """1 when the row's behaviour code equals ``code``, else 0."""
    behavior = F.col("behavior_type") if behavior is None else behavior
    return F.when(behavior == code, 1).otherwise(0)


def weight(behavior: Column | None = None, weights: dict | None = None) -> Column:
    """Weight of a row by its behaviour code; unknown codes weigh 0."""
    behavior = F.col("behavior_type") if behavior is None else behavior
    weights = BEHAVIOR_WEIGHTS if weights is None else weights
    expr = F.lit(0.0)
    for code in sorted(weights, reverse=True):
        expr = F.when(behavior == code, F.lit(float(weights[code]))).otherwise(expr)
    return expr


def weighted_sum(view: Column, fav: Column, cart: Column, buy: Column, weights: dict | None = None) -> Column:
    """Weighted score from per-kind counts, added in a fixed order so it repeats exactly."""
    weights = BEHAVIOR_WEIGHTS if weights is None else weights
    return (
        view * F.lit(float(weights[VIEW]))
        + fav * F.lit(float(weights[FAVOURITE]))
        + cart * F.lit(float(weights[CART]))
        + buy * F.lit(float(weights[BUY]))
    )


def stand_in_score(weighted_score: Column | None = None) -> Column:
    """A fixed score ``s / (1 + s)`` of the weighted score, used where no model is fitted."""
    s = F.col("weighted_score") if weighted_score is None else weighted_score
    return s / (F.lit(1.0) + s)


def clean_score(score: Column) -> Column:
    """The score as a double in which NaN becomes null, the only missing marker."""
    s = score.cast("double")
    return F.when(~F.isnan(s), s)


def draw_key(seed: int, purpose: str, *cols: str) -> Column:
    """Seeded hash of a row's key: hex text whose order is a repeatable random order.

    It depends only on the seed and the key values, never on partitioning or arrival order.
    """
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def draw_prefix(key: Column) -> Column:
    """The leading 32 bits of a draw key as a non-negative integer, in the same order as the key."""
    return F.conv(F.substring(key, 1, 8), 16, 10).cast("bigint")


def draw_bucket(prefix: Column, bits: Column) -> Column:
    """The leading ``bits`` (0 to 32) of a draw prefix: buckets in the key's order."""
    # Dividing by a power of two is exact in double precision for 32-bit prefixes.
    return F.floor(prefix / F.pow(F.lit(2.0), F.lit(32) - bits)).cast("bigint")


def bucket_bits(rows: Column) -> Column:
    """Bits that split ``rows`` rows into about ``sqrt(rows)`` buckets (4 to 24 bits).

    Both the per-bucket counts and the rows of any one bucket then stay near ``sqrt(rows)``.
    """
    return F.greatest(F.lit(4), F.least(F.lit(24), F.ceil(F.log2(F.greatest(rows, F.lit(2))) / 2))).cast("int")
