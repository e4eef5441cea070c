"""Activity bitmaps: a list of active dates packed into the low 32 bits of a
bigint, the most recent day on the left (bit 31)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_WIDTH = 32


def _date(value: Column | str | dt.date) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def _ages(dates: Column, anchor: Column) -> Column:
    return F.transform(dates, lambda d: F.datediff(anchor, d))


def active_bitmap(dates: Column | str, anchor: Column | str | dt.date, days: int = 31) -> Column:
    """Bit ``31 - age`` set for every date whose age (days before ``anchor``)
    lies in ``[0, days)``; older and later dates set nothing. ``days`` is at
    most 32 so the shift stays inside the low word and the bigint stays
    non-negative."""
    if not 0 < days <= BITMAP_WIDTH:
        raise ValueError(f"days must be in 1..{BITMAP_WIDTH}, got {days}")
    arr = F.col(dates) if isinstance(dates, str) else dates
    anchor_c = _date(anchor)
    ages = F.filter(_ages(arr, anchor_c), lambda a: (a >= 0) & (a < days))
    one = F.lit(1).cast("bigint")
    return F.aggregate(
        F.array_distinct(ages),
        F.lit(0).cast("bigint"),
        lambda acc, a: acc.bitwiseOR(F.call_function("shiftleft", one, F.lit(BITMAP_WIDTH - 1) - a)),
    )


def bitmap_bits(bitmap: Column | str) -> Column:
    """The bitmap as 32 characters ``0``/``1``, highest bit first."""
    c = F.col(bitmap) if isinstance(bitmap, str) else bitmap
    return F.lpad(F.bin(c.bitwiseAND(F.lit(0xFFFFFFFF))), BITMAP_WIDTH, "0")
