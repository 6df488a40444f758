"""Driver-side handling of snapshot instants (always UTC)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def to_utc(value: datetime | str) -> datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or an ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def epoch_micros(value: datetime | str) -> int:
    v = to_utc(value)
    delta = v - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def floor_seconds(value: datetime | str) -> int:
    """Unix seconds of the instant, rounded down."""
    return epoch_micros(value) // 1_000_000


def instant_lit(value: datetime | str) -> Column:
    """A timestamp literal for the instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def hour_floor(value: datetime | str) -> datetime:
    return to_utc(value).replace(minute=0, second=0, microsecond=0)


def previous_hours(value: datetime | str, n: int) -> list[datetime]:
    """The instant's hour followed by the ``n`` hours before it."""
    h = hour_floor(value)
    return [h - timedelta(hours=k) for k in range(n + 1)]
