"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from chronofold.functions.bits import active_bitmap, bitmap_bits
from chronofold.functions.text import clock_to_minutes_expr, contains_marker, readable_timestamp
from chronofold.functions.tiers import SCORING_TIERS, tier_of

__all__ = [
    "active_bitmap",
    "bitmap_bits",
    "clock_to_minutes_expr",
    "contains_marker",
    "readable_timestamp",
    "SCORING_TIERS",
    "tier_of",
]
