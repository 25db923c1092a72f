"""The as-of time of a run. Jobs take the time as a parameter, so runs are reproducible."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Minimum gap between the load timestamps of consecutive batches, even with a fixed clock.
TIMESTAMP_STEP = timedelta(milliseconds=1)
_MICROSECOND = timedelta(microseconds=1)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * _MICROSECOND


def start_of(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of ``day``'s month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Clock:
    """An as-of timestamp and the lookback period, in calendar months, for historical reports.

    ``now`` is normalized to UTC; a naive datetime is assumed to be in UTC.
    """

    now: datetime
    months: int = 6

    def __post_init__(self) -> None:
        aware_now = self.now if self.now.tzinfo else self.now.replace(tzinfo=UTC)
        object.__setattr__(self, "now", aware_now.astimezone(UTC))

    @classmethod
    def end_of(cls, day: date) -> Clock:
        """Return a clock set to 23:59:59 UTC on ``day``."""
        return cls(datetime.combine(day, time(23, 59, 59)))

    @property
    def today(self) -> date:
        return self.now.date()

    @property
    def period_start(self) -> date:
        return month_start(self.today, 1 - self.months)

    @property
    def period_days(self) -> list[date]:
        num_days = (self.today - self.period_start).days + 1
        return [
            self.period_start + timedelta(days=offset) for offset in range(num_days)
        ]

    @property
    def previous_month_end(self) -> date:
        return month_start(self.today) - timedelta(days=1)


# Clock provider that a streaming job calls before each micro-batch.
MovingClock = Callable[[], Clock]


def wall_clock() -> Clock:
    """Return a clock set to the current time. Real-time streams use this as their provider."""
    return Clock(datetime.now(UTC))


# End of H1 2025: the default clock for jobs called without one.
PERIOD_END = Clock.end_of(date(2025, 6, 30))
