"""Study configuration: every literal that defines the technology cohort and the analysis.

Another technology, office or time frame is another ``StudyConfig``; no operator hard-codes
these values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Date that the sources use for an unknown filing or publication date.
SENTINEL_DATE = dt.date(9999, 12, 31)

# The eight numeric value indicators of the litigation model, in model order.
FEATURES = (
    "publn_claims",
    "fwd_cit",
    "bck_cit",
    "sci_cit",
    "ipc",
    "patentees",
    "inventors",
    "docdb_family_size",
)

# Continent labels of the analysis table; the first one is the model baseline.
CONTINENT_LEVELS = ("other", "Americas", "Asia", "Europe", "multi-continent")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one cohort study."""

    # LED main group: a class symbol with subclass H01L, a blank, then main group 33.
    class_pattern: str = "H01L% 33/%"
    ipr_type: str = "PI"
    triad_offices: tuple[str, ...] = ("US", "JP", "EP")
    cohort_office: str = "US"
    citation_window_days: int = 1830
    sentinel_date: dt.date = SENTINEL_DATE
    filed_after: dt.date = dt.date(1968, 3, 28)
    published_before: dt.date = dt.date(2014, 1, 1)
    period_cut: dt.date = dt.date(2005, 1, 1)
    # Publications after this date count as recent in the cohort profile.
    recent_after: dt.date = dt.date(2000, 1, 1)
    folded_continents: tuple[str, ...] = ("Africa", "Oceania")
    fold_label: str = "other"
    multi_label: str = "multi-continent"
    continent_levels: tuple[str, ...] = CONTINENT_LEVELS
    features: tuple[str, ...] = FEATURES
    # Offices and open year bounds of the grant trend chart.
    trend_offices: tuple[str, ...] = ("CN", "TW", "JP", "EP", "KR", "US")
    trend_after_year: int = 1980
    trend_before_year: int = 2014
    sensitivity_windows: tuple[int, ...] = field(default=(1095, 1830, 3650))

    @property
    def baseline_continent(self) -> str:
        return self.continent_levels[0]


DEFAULT = StudyConfig()
