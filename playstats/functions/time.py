"""Instants, rounding and time units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date 'T' time, optional fraction, then 'Z' or a +hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

MS_PER_MINUTE = 60000.0
MS_PER_HOUR = 3600000.0
MS_PER_DAY = 86400000.0


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with 'Z' or an offset; anything else is NULL."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def round_half_up(x: Column, digits: int = 0) -> Column:
    """floor(x * 10^d + 0.5) / 10^d, the rounding the dashboard shows."""
    scale = 10.0 ** digits
    return F.floor(x * scale + 0.5) / scale


def duration_units(total_ms: Column) -> list[Column]:
    """total_minutes, total_hours, total_days from a summed duration in ms."""
    return [(total_ms / MS_PER_MINUTE).alias("total_minutes"),
            (total_ms / MS_PER_HOUR).alias("total_hours"),
            (total_ms / MS_PER_DAY).alias("total_days")]
