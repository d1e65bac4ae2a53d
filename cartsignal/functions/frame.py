"""The point-in-time frame of a feature build: cutoff, lookback windows, label horizon."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column

from cartsignal.functions.columns import ntz

TS_FORMAT = "%Y-%m-%d %H:%M:%S"
DEFAULT_WINDOWS: tuple[int | None, ...] = (3, 7, 15, 30, 45, 60, None)


def window_label(days: int | None) -> str:
    """Column-name suffix of a lookback window: ``3d`` ... or ``all`` for the whole history."""
    return "all" if days is None else f"{days}d"


def _parse(ts: str | datetime) -> datetime:
    if isinstance(ts, datetime):
        return ts
    text = ts.strip()
    return datetime.strptime(text, TS_FORMAT) if len(text) > 10 else datetime.strptime(text, "%Y-%m-%d")


@dataclass(frozen=True)
class Frame:
    """History ``ts < cutoff`` and the label window ``cutoff <= ts < cutoff + horizon``.

    Lookback window ``W`` days covers ``cutoff - W days <= ts < cutoff``; ``None``
    stands for the whole history.  Intervals are half-open, so an event stamped
    exactly at the cutoff belongs to the label window.
    """

    cutoff: datetime
    horizon_days: int = 5
    windows: tuple[int | None, ...] = field(default=DEFAULT_WINDOWS)

    @staticmethod
    def at(cutoff: str | datetime, horizon_days: int = 5, windows: tuple[int | None, ...] = DEFAULT_WINDOWS) -> "Frame":
        return Frame(_parse(cutoff), horizon_days, tuple(windows))

    def with_windows(self, windows: tuple[int | None, ...]) -> "Frame":
        return Frame(self.cutoff, self.horizon_days, tuple(windows))

    @property
    def finite_windows(self) -> tuple[int, ...]:
        return tuple(sorted(w for w in self.windows if w is not None))

    @property
    def has_all(self) -> bool:
        return None in self.windows

    @property
    def ordered_windows(self) -> tuple[int | None, ...]:
        """Windows shortest first, the whole history last."""
        return self.finite_windows + ((None,) if self.has_all else ())

    def shifted(self, days: int) -> datetime:
        return self.cutoff + timedelta(days=days)

    def lit_cutoff(self) -> Column:
        return ntz(self.cutoff.strftime(TS_FORMAT))

    def lit_start(self, days: int) -> Column:
        """Lower bound of the ``days`` lookback window."""
        return ntz((self.cutoff - timedelta(days=days)).strftime(TS_FORMAT))

    def lit_horizon_end(self) -> Column:
        return ntz(self.shifted(self.horizon_days).strftime(TS_FORMAT))

    @property
    def cutoff_date(self) -> str:
        return self.cutoff.strftime("%Y-%m-%d")
