"""Search and quality thresholds, with their defaults."""

from __future__ import annotations

import datetime
from dataclasses import dataclass, replace

AS_CODED = "as_coded"
DOCUMENTED = "documented"

# Largest number of recent years a trend check may ask for.
TREND_YEARS_CAP = 30


def current_year() -> int:
    """The calendar year in which the job runs: the "present" of the gates."""
    return datetime.date.today().year


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds that decide which station records are adequate.

    ``semantics`` picks the quality rules: ``as_coded`` counts rows and uses
    the strict "more than" gates; ``documented`` counts distinct fully
    observed days, asks every recent year to be present and uses "at least"
    gates.
    """

    radius_deg: float = 3.0
    first_year: int = 1900
    min_days: int = 15
    recent_years: int = 5
    trend_years: int = 25
    last_base_year: int = 1955
    base_years: int = 30
    max_candidates: int = 50
    trend_window: int = 30
    semantics: str = AS_CODED

    def __post_init__(self) -> None:
        if self.semantics not in (AS_CODED, DOCUMENTED):
            raise ValueError(f"unknown semantics {self.semantics!r}")
        if not self.radius_deg > 0:
            raise ValueError("radius_deg must be positive")
        if self.max_candidates < 1:
            raise ValueError("max_candidates must be at least 1")

    @property
    def capped_trend_years(self) -> int:
        return min(self.trend_years, TREND_YEARS_CAP)

    def with_(self, **changes) -> "QualityPolicy":
        return replace(self, **changes)

    def thresholds(self) -> dict[str, float | int]:
        """The per-request threshold columns and their values."""
        return {
            "radius_deg": float(self.radius_deg),
            "first_year": self.first_year,
            "min_days": self.min_days,
            "recent_years": self.recent_years,
            "trend_years": self.capped_trend_years,
            "last_base_year": self.last_base_year,
            "base_years": self.base_years,
        }


# Columns that, with the station id, decide a station's verdict.
VERDICT_KEYS = ["min_days", "recent_years", "trend_years", "first_year", "last_base_year", "base_years"]
