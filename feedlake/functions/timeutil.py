"""Durations between zone-free timestamps, as fractional units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional hours (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_MICROS_PER_HOUR)


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional days."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(_MICROS_PER_DAY)
