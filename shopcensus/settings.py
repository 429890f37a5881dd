"""Census configuration: reporting period, thresholds and size tiers."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

# Enterprise size classes, smallest first: micro, small, medium and large.
TIERS = ("mikro", "kecil", "menengah", "besar")

_MONTH_KEY_PATTERN = re.compile(r"[0-9]{4}(0[1-9]|1[0-2])")


def shift_month(month: str, offset: int) -> str:
    """Return the 'YYYYMM' key that is `offset` calendar months after `month`."""
    year, month_index = divmod(int(month[:4]) * 12 + int(month[4:]) - 1 + offset, 12)
    return f"{year:04d}{month_index + 1:02d}"


@dataclass(frozen=True)
class Settings:
    """Configuration for building the directory. Values are validated on construction.

    Attributes:
        first_month, last_month: The reporting period, inclusive, as 'YYYYMM'.
        gap_month: A month the scraper missed, to be imputed from the next month, or None.
        short_counter_days: The lookback window of the `sold` counter, in days.
        fence_iqrs: The distance from the quartiles to the outlier fences, in interquartile ranges.
        max_seasonal_variance: The seasonal index variance above which a listing is seasonal.
        min_months: The minimum number of observed months in the period for a listing to qualify.
        catalog_excluded_months: Months whose catalog rows are ignored in listing identity checks.
        recycled_titles, recycled_categories: A listing with at least this many titles, and this
            many names at each category level, is treated as reused for other products.
        price_range_drop: Listings whose price range exceeds this percentage are dropped.
        price_range_flag: Listings whose price range reaches this percentage are anomalies.
        max_categories: The maximum number of names per category level for an included listing.
        tier_bounds: The inclusive upper turnover bounds of all size tiers but the largest.
    """

    first_month: str = "202001"
    last_month: str = "202012"
    gap_month: str | None = "202008"
    short_counter_days: int = 30
    fence_iqrs: float = 1.5
    max_seasonal_variance: float = 3.25
    min_months: int = 5
    catalog_excluded_months: tuple[str, ...] = ()
    recycled_titles: int = 4
    recycled_categories: tuple[int, int, int] = (0, 3, 3)
    price_range_drop: float = 98.0
    price_range_flag: float = 95.0
    max_categories: tuple[int, int, int] = (2, 3, 3)
    tier_bounds: tuple[float, float, float] = (
        300_000_000,
        2_500_000_000,
        50_000_000_000,
    )

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if isinstance(value, list):
                object.__setattr__(self, name, tuple(value))
        months = [self.first_month, self.last_month, *self.catalog_excluded_months]
        if self.gap_month is not None:
            months.append(self.gap_month)
        for month in months:
            if not (isinstance(month, str) and _MONTH_KEY_PATTERN.fullmatch(month)):
                raise ValueError(f"a month must be written as 'YYYYMM', not {month!r}")
        if self.first_month > self.last_month:
            raise ValueError(
                f"the period is reversed: {self.first_month} to {self.last_month}"
            )
        for name in ("recycled_categories", "max_categories", "tier_bounds"):
            if len(getattr(self, name)) != 3:
                raise ValueError(f"{name} needs three values")
        if not self.tier_bounds[0] < self.tier_bounds[1] < self.tier_bounds[2]:
            raise ValueError(f"tier_bounds must rise: {self.tier_bounds}")
        for name in (
            "short_counter_days",
            "fence_iqrs",
            "max_seasonal_variance",
            "min_months",
        ):
            if not getattr(self, name) >= 0:
                raise ValueError(f"{name} must not be negative")
        if self.recycled_titles < 1:
            raise ValueError("recycled_titles must be at least 1")

    @property
    def months(self) -> list[str]:
        """The months of the reporting period, in order."""
        months = [self.first_month]
        while months[-1] < self.last_month:
            months.append(shift_month(months[-1], 1))
        return months

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text))


DEFAULTS = Settings()
