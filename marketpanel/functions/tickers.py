"""Ticker validation and market classification by ticker and sector."""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, when

from marketpanel.config import FUND_SECTOR

# Market labels used in the quality report and the universe.
MARKET_GROUPS = {
    "ETF": "ETFs (Protegidos)",
    "UK": "FTSE 100 (UK)",
    "US": "S&P 500 (USA)",
}


def is_uk(ticker_col: str = "ticker") -> Column:
    """Check whether the ticker ends with the London suffix `.L`, ignoring case."""
    return col(ticker_col).endswith(".L") | col(ticker_col).endswith(".l")


def matches_uk_pattern(ticker_col: str = "ticker") -> Column:
    """Check whether the ticker matches `.L` as an unanchored regex, which also matches `ABLC`."""
    return col(ticker_col).rlike(r"[^\n]L")


def is_well_formed(ticker_col: str = "ticker") -> Column:
    """Check whether the ticker is uppercase alphanumeric, with optional share class and `.L`."""
    return col(ticker_col).rlike(r"\A[A-Z0-9]+(?:-[A-Z0-9]+)?(?:\.L)?\z")


def market(ticker_col: str = "ticker", sector_col: str = "sector") -> Column:
    """Return `ETF` for funds on any exchange, otherwise `UK` or `US` based on the ticker."""
    return (
        when(col(sector_col) == FUND_SECTOR, "ETF")
        .when(is_uk(ticker_col), "UK")
        .otherwise("US")
    )


def market_group(ticker_col: str = "ticker", sector_col: str = "sector") -> Column:
    """Return the label for the asset's market."""
    labels = create_map(*(lit(text) for pair in MARKET_GROUPS.items() for text in pair))
    return labels[market(ticker_col, sector_col)]
