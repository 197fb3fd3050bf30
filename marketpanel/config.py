"""Job configuration: date ranges, screening thresholds and default rules."""

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

TRADING_DAYS_PER_YEAR = 252
BENCHMARK_TICKER = "BENCHX"

# Reserved sector labels for funds and for profiles with no sector.
FUND_SECTOR = "ETF"
UNKNOWN_SECTOR = "Unknown"


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Period:
    """Date range from `start` (inclusive) to `end` (exclusive, defaults to today in UTC)."""

    start: date = date(2016, 1, 1)
    end: date = field(default_factory=today)

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"the period from {self.start} to {self.end} holds no day")

    def months(self) -> list[date]:
        """Return the first day of every month whose last day falls within the period."""
        start_index, end_index = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            date(index // 12, index % 12 + 1, 1)
            for index in range(start_index, end_index)
        ]


# Ten full years. The end date is fixed so that results do not depend on the run date.
STUDY_PERIOD = Period(end=date(2026, 1, 1))


@dataclass(frozen=True)
class Screen:
    """Minimum history, size and mean daily volume required for an asset to be investable.

    Thresholds are inclusive and sizes are in local currency. Funds are screened on history only.
    """

    min_days: int = 2300
    min_us_size: int = 15_000_000_000
    min_uk_size: int = 3_500_000_000
    min_volume: int = 250_000


STANDARD_SCREEN = Screen()

# Monthly reselection requires one year of history; the standard nine would exclude every asset.
MONTHLY_SCREEN = Screen(min_days=TRADING_DAYS_PER_YEAR)


@dataclass(frozen=True)
class Indicator:
    """A macro series, its panel column name and its lag in observations."""

    series_id: str
    column: str
    lag: int = 0


# UK CPI is lagged because it is published the month after its reference month.
US_INFLATION = Indicator("T10YIE", "us_inflation_exp")
UK_PRICES = Indicator("GBRCPIALLMINMEI", "uk_cpi", lag=1)
INDICATORS = (US_INFLATION, UK_PRICES)
MACRO_COLUMNS = tuple(indicator.column for indicator in INDICATORS)

# Default universe quotas by market and sector (200 in total), used when a load has no quota table.
STANDARD_QUOTAS = {
    "US": {
        "Technology": 38,
        "Financial Services": 17,
        "Healthcare": 16,
        "Consumer Cyclical": 14,
        "Industrials": 11,
        "Communication Services": 10,
        "Consumer Defensive": 8,
        "Energy": 6,
        "Real Estate": 4,
        "Utilities": 3,
        "Basic Materials": 3,
    },
    "UK": {
        "Financial Services": 10,
        "Consumer Defensive": 9,
        "Healthcare": 6,
        "Energy": 6,
        "Basic Materials": 6,
        "Industrials": 5,
        "Consumer Cyclical": 3,
        "Communication Services": 2,
        "Utilities": 2,
        "Real Estate": 1,
    },
    "ETF": {FUND_SECTOR: 20},
}

# Default overrides for funds and investment trusts that have no sector in the price feeds,
# highest priority first. Used when a load has no override table.
STANDARD_OVERRIDES = {
    FUND_SECTOR: "AGG BND IEI SHY TLT LQD HYG SPY IVV VTI IWM VEA EFA EEM VWO XLK VNQ GLD IAU DBC",
    "Financial Services": "FISV ALW.L FCIT.L III.L PSH.L SMT.L",
    "Technology": "PCT.L",
}
