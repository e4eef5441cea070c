"""Threshold tiers: a score mapped to a label by strict lower bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring classes by points per game, highest first: a score strictly over
# the bound earns the label; anything else, NULL included, is "bad".
SCORING_TIERS: tuple[tuple[float, str], ...] = ((20.0, "star"), (15.0, "good"), (10.0, "average"))
SCORING_DEFAULT = "bad"
# The scoring-class labels in their declared order.
SCORING_LABELS: tuple[str, ...] = ("bad", "average", "good", "star")


def tier_of(
    score: Column | str,
    cuts: Sequence[tuple[float, str]] = SCORING_TIERS,
    default: str = SCORING_DEFAULT,
) -> Column:
    """The label of the first cut whose bound ``score`` strictly exceeds,
    cuts taken in the given order; ``default`` otherwise, also for NULL."""
    c = F.col(score) if isinstance(score, str) else score
    expr = None
    for bound, label in cuts:
        cond = c > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
