"""Business rules of the time clock, collected in one frozen object.

The defaults are the rules the clock application has always applied; a custom
``Policy`` can close the gaps between tiers or move the standard window
without touching any operator.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BreakTier:
    """A break allowance that applies when the day's shift seconds S satisfy
    ``above < S < below`` (either bound may be open)."""

    tier: int
    above: int | None
    below: int | None
    allowance: int


@dataclass(frozen=True)
class Policy:
    # Break allowance tiers, first match wins.  Shift totals of exactly 6 h or
    # 10 h fall in no tier and are never adjusted.
    break_tiers: tuple[BreakTier, ...] = (
        BreakTier(tier=1, above=36000, below=None, allowance=1800),
        BreakTier(tier=2, above=21600, below=36000, allowance=1200),
        BreakTier(tier=3, above=None, below=21600, allowance=600),
    )
    # Standard hours run from 06:00 to 22:00 of the event's start date; the
    # rest is graveyard time.
    standard_start_hour: int = 6
    standard_end_hour: int = 22
    # The older calculator discards bucket values outside [0, 14 h].
    legacy_max_seconds: int = 50400
    # Values written by the automatic break adjuster.
    adjust_comment: str = "Excess Break"
    adjuster: str = "Auto-Adjuster"
    adjust_type: int = 0
    # Values of the shifts created by the midnight rollover.
    rollover_comment: str = "shift splitter"
    rollover_event: str = "shift"
    rollover_flag: str = "TRUE"
    rollover_scheduled: int = 510
    not_found: str = "NOT FOUND"
    # Comment marker left by the force-close job.
    force_close_marker: str = "Machete"
    # Calculator settling window: events that started between 48 h and 24 h
    # before the run.
    settle_min_hours: int = 24
    settle_max_hours: int = 48


DEFAULT_POLICY = Policy()
