"""Parameters of the feature job."""

from __future__ import annotations

from dataclasses import dataclass

# Window lengths, in minutes, that produce an average; other lengths are ignored.
SUPPORTED_WINDOWS = (1, 5, 10, 240)
# The window class that, in the live job's reading, averages the whole lookback
# without a sample-time test.
LOOKBACK_WINDOW = 240
# Earlier arrival hours read besides the current one.
LOOKBACK_HOURS = 4


@dataclass(frozen=True)
class FeatureConfig:
    """How a feature row is computed.

    ``strict=False`` reproduces the live job: the lookback stops at the first
    missing arrival hour, samples dated after the snapshot instant count, and the
    240-minute tags average everything scanned.  ``strict=True`` reads all five
    hours, drops future samples and applies a true 240-minute window.
    """

    windows: tuple[int, ...] = SUPPORTED_WINDOWS
    lookback_window: int = LOOKBACK_WINDOW
    lookback_hours: int = LOOKBACK_HOURS
    strict: bool = False

    @property
    def untimed_windows(self) -> tuple[int, ...]:
        """Window lengths averaged without a sample-time test."""
        return () if self.strict else (self.lookback_window,)


DEFAULT = FeatureConfig()
STRICT = FeatureConfig(strict=True)
