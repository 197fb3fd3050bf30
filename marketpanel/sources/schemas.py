"""Explicit schemas for the raw inputs and the panel. Schema inference is never used."""

PRICE_BARS = (
    "ticker string, ts timestamp_ltz, exchange_tz string, close double, volume bigint, "
    "fetched_at timestamp_ltz"
)
BAR_FILES = "file_id bigint, ticker string, fetched_at timestamp_ltz, body string"
INSTRUMENT_PROFILES = "ticker string, fetched_at timestamp_ltz, info string"
MACRO_FILES = "file_id bigint, series_id string, fetched_at timestamp_ltz, http_status int, body string"
EXCHANGE_RATES = "currency string, date date, rate double, fetched_at timestamp_ltz"
TICKER_LIST = "ticker string"
SECTOR_OVERRIDES = "ticker string, sector string, priority int"
SECTOR_QUOTAS = "market string, sector string, quota int"

PANEL_TYPES = {
    "date": "date",
    "ticker": "string",
    "sector": "string",
    "adj_close": "double",
    "volume": "bigint",
    "div_yield": "double",
    "aum": "bigint",
    "us_inflation_exp": "double",
    "uk_cpi": "double",
}
PANEL_COLUMNS = tuple(PANEL_TYPES)
PANEL = ", ".join(f"{name} {data_type}" for name, data_type in PANEL_TYPES.items())
