"""Parsing of delivered text: local timestamps, clock minutes, status markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time as "YYYY-MM-DD HH:MM:SS" with an optional fraction of up to six digits.
LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Minutes played as "M:S", or whole minutes alone.
CLOCK_PATTERN = r"^(\d+):(\d+)\z"
WHOLE_MINUTES_PATTERN = r"^\d+\z"


def readable_timestamp(text: Column | str) -> Column:
    """``text`` as a timestamp without time zone, or NULL when it does not
    read: NULL, free text such as ``unknown``, another layout, or an
    impossible calendar value."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(LOCAL_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def clock_to_minutes_expr(text: Column | str) -> Column:
    """``MM:SS`` to fractional minutes; digits alone are whole minutes.
    Anything else, and NULL, gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    minutes = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("double")
    seconds = F.regexp_extract(c, CLOCK_PATTERN, 2).try_cast("double")
    return (
        F.when(c.rlike(CLOCK_PATTERN), minutes + seconds / F.lit(60.0))
        .when(c.rlike(WHOLE_MINUTES_PATTERN), c.try_cast("double"))
    )


def contains_marker(text: Column | str, marker: str) -> Column:
    """True when ``text`` contains ``marker`` (case-sensitive); False, never
    NULL, for a NULL text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.contains(marker), F.lit(False))
