"""Parameters of the screen, in one frozen object.

No operator reads the clock: the run date ``as_of`` is always a parameter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# The six factors of the regression, in the order of the stored factor table.
FACTORS = ("mkt_rf", "smb", "hml", "rmw", "cma", "wml")

# Operating metrics that feed the P/E model.
PE_FEATURES = ("roce", "margin", "debt", "reserves", "assets")


@dataclass(frozen=True)
class ScreenConfig:
    as_of: dt.date = dt.date(2027, 1, 1)
    lookback_days: int = 3650
    risk_free: float = 0.065
    periods_per_year: int = 52
    min_daily_closes: int = 10
    min_weekly_returns: int = 5
    min_sharpe: float = 1.0
    min_upside: float = 0.0
    factors: tuple = FACTORS
    coverage_group_size: int = 60
    coverage_min_ratio: float = 0.9
    perf_weeks: int = 156
    fundamentals_years: int = 3
    limit: int | None = None
    pe_features: tuple = PE_FEATURES
    forest: dict = field(
        default_factory=lambda: {"numTrees": 100, "maxDepth": 6, "minInstancesPerNode": 5, "seed": 42}
    )

    def with_(self, **kw) -> "ScreenConfig":
        return replace(self, **kw)

    @property
    def weekly_rf(self) -> float:
        return self.risk_free / self.periods_per_year


DEFAULT = ScreenConfig()


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
