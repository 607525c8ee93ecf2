"""Fleets, study period and cleaning thresholds.

A fleet is configuration, not code: its name, the names of its pickup and
dropoff columns in the trip files, and the lookup key of its emission factor.
All fleets share one trip table keyed by ``cab_color``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class FleetSpec:
    """One taxi fleet and the layout of its trip files."""

    name: str
    pickup_column: str
    dropoff_column: str

    @property
    def factor_key(self) -> str:
        """Vehicle type the exact factor lookup matches, e.g. ``yellow_taxi``."""
        return f"{self.name}_taxi"

    @property
    def report_name(self) -> str:
        """Fleet label used in reports (``YELLOW``, ``GREEN``)."""
        return self.name.upper()


# The two fleets, in report order (yellow before green), with their timestamp columns.
YELLOW = FleetSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN = FleetSpec("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
DEFAULT_FLEETS: tuple[FleetSpec, ...] = (YELLOW, GREEN)


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Period:
    """A half-open pickup period ``[start, end)`` of calendar dates."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"period end {self.end} is before its start {self.start}")

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date) -> "Period":
        return cls(_as_date(start), _as_date(end))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        start = dt.date(year, month, 1)
        end = dt.date(year + month // 12, month % 12 + 1, 1)
        return cls(start, end)

    def month_starts(self) -> list[dt.date]:
        """First days of the calendar months that overlap the period (none for an empty period)."""
        if self.start >= self.end:
            return []
        out, y, m = [], self.start.year, self.start.month
        while dt.date(y, m, 1) < self.end:
            out.append(dt.date(y, m, 1))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


# The study period: pickups from 2015-01-01 up to, not including, 2025-01-01.
DEFAULT_PERIOD = Period(dt.date(2015, 1, 1), dt.date(2025, 1, 1))


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning rules and of the load profile."""

    max_miles: float = 100.0  # a trip may be at most this long (inclusive)
    max_boundaries: int = 86_400  # at most one day of whole-second boundaries
    profile_max_miles: float = 200.0  # load profile keeps 0..200 miles
    profile_max_passengers: int = 8  # and 0..8 passengers
    exact_fallback_gpm: float = 300.0  # exact lookup: factor when none matches


DEFAULT_RULES = CleaningRules()
