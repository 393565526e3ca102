"""Reference SQL (DuckDB dialect) stating what each job returns, over tables named as inputs.

Every ``NAME.sql`` file here is one statement over the tables ``behavior_log``, ``target_items``
and ``score_file``. A token ``@fragment`` stands for the statement of ``fragment.sql`` as a
sub-query, so shared definitions such as the readable log are written once; a token
``@fragment{inner=other}`` expands ``fragment`` with ``other`` in place of every ``inner``
inside it (to run a chain of fragments on a restricted log, say). The statements are
plain, brute-force definitions (window days joined to their rows, a cross product of thresholds
and rows), independent of how the Spark jobs compute the same results, and serve as checks.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_TOKEN = re.compile(r"@([a-z_]+)(?:\{([a-z_]+)=([a-z_]+)\})?")

# Shared sub-queries; every other file is the statement of the job of that name.
FRAGMENTS = (
    "readable_log",
    "target_catalog",
    "clean_log",
    "training_features",
    "variant_training_features",
    "prediction_features",
    "eligible_days",
    "final_quota",
    "variant_quota",
    "final_sampled_negatives",
    "final_training_rows",
    "stand_in_sweep",
    "stand_in_best",
    "stand_in_trailing",
    "stand_in_candidates",
    "stand_in_selection",
    "last_day_carts",
    "hourly_counts",
    "daily_activity",
    "readable_log_before_last_day",
    "last_day_target_purchases",
    "dated_log",
)


@cache
def statement(name: str, swaps: tuple[tuple[str, str], ...] = ()) -> str:
    """The full statement of ``name``, with every fragment expanded (and ``swaps`` applied)."""
    text = (_HERE / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        name, table = m.group(1), dict(swaps)
        more = dict(table)
        if name in table:
            # The stand-in is expanded without its own swap, so it may build on the original.
            more.pop(name)
            name = table[name]
        if m.group(2):
            more[m.group(2)] = m.group(3)
        return "(\n" + statement(name, tuple(sorted(more.items()))) + "\n)"

    return _TOKEN.sub(expand, text)


def job_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in FRAGMENTS)
