"""Parameters that change results, with the defaults of the late-clock study."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class LateClockParams:
    """Thresholds of the late-clock comparison.

    window_low..window_high (inclusive, seconds left) is the 2-for-1 window.
    Shots from min_late up to window_low are patient late shots at any
    distance; shots under min_late count only when they are not heaves,
    i.e. when the distance is unknown or at most heave_ft feet.
    """

    window_low: float = 28
    window_high: float = 38
    min_late: float = 3
    heave_ft: float = 35.0
    regulation_only: bool = True

    def with_(self, **changes) -> "LateClockParams":
        return replace(self, **changes)


@dataclass(frozen=True)
class SeasonRange:
    """Inclusive range of playoff years (2010 means the 2009-10 playoffs)."""

    first: int = 2010
    last: int = 2025


DEFAULT_PARAMS = LateClockParams()
DEFAULT_SEASONS = SeasonRange()
