"""Settings of the recommender: behaviour codes, weights, window length and the two presets.

The two presets differ only in the values listed in :class:`Preset`; every job takes a preset
so that the same code runs both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Behaviour codes of the log.
VIEW, FAVOURITE, CART, BUY = 1, 2, 3, 4

# Fixed weight of each behaviour code: purchases per action of that kind, measured once on the
# full log (view, favourite, cart, buy). Any other code weighs 0.
BEHAVIOR_WEIGHTS = {
    VIEW: 20989 / 1863827,
    FAVOURITE: 20989 / 32506,
    CART: 20989 / 53646,
    BUY: 1.0,
}

# Days of history in one feature window; the label day is the day after the window.
WINDOW_DAYS = 2

# Seed of every random draw (negative sampling, row order, model).
SEED = 42

# A window needs at least this many positive rows to fit a model.
MIN_POSITIVES = 5

# Fallback of the threshold search when no grid point has a positive F1.
FALLBACK_THRESHOLD = 0.5

# Percentiles reported by the score summaries.
SUMMARY_PERCENTILES = (0.5, 0.7, 0.8, 0.9, 0.95, 0.99)


@dataclass(frozen=True)
class ThresholdGrid:
    """Thresholds ``k / 100`` for ``k`` from ``first`` to ``last`` in steps of ``step``."""

    first: int
    last: int
    step: int

    @property
    def points(self) -> list[int]:
        return list(range(self.first, self.last + 1, self.step))

    @property
    def values(self) -> list[float]:
        return [k / 100 for k in self.points]


@dataclass(frozen=True)
class QuotaTiers:
    """Negatives kept per positive: ``small`` under 100 positives, ``medium`` under 500, else ``large``."""

    small: float
    medium: float
    large: float
    small_below: int = 100
    medium_below: int = 500


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings of the purchase model."""

    trees: int
    learning_rate: float = 0.05
    max_leaves: int = 32
    min_rows_per_leaf: int = 50
    feature_fraction: float = 0.8
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0
    seed: int = SEED


@dataclass(frozen=True)
class Preset:
    """Everything that distinguishes one recommendation run from another."""

    name: str
    trees: TreeSettings
    quota: QuotaTiers
    grid: ThresholdGrid
    earliest_start: dt.date | None
    candidate_rule: str  # "any_signal" or "score_only"
    window_days: int = WINDOW_DAYS
    seed: int = SEED
    trailing_windows: int = 3
    min_positives: int = MIN_POSITIVES
    weights: dict = field(default_factory=lambda: dict(BEHAVIOR_WEIGHTS))


FINAL = Preset(
    name="final",
    trees=TreeSettings(trees=1500, l1_penalty=0.1, l2_penalty=0.1),
    quota=QuotaTiers(3, 2, 1.5),
    grid=ThresholdGrid(10, 94, 1),
    earliest_start=None,
    candidate_rule="any_signal",
)

VARIANT = Preset(
    name="variant",
    trees=TreeSettings(trees=1000),
    quota=QuotaTiers(5, 3, 2),
    grid=ThresholdGrid(10, 90, 5),
    earliest_start=dt.date(2014, 12, 1),
    candidate_rule="score_only",
)
