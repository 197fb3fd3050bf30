"""Builders for input rows. All tickers, companies and values in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel.sources import schemas

US_SERIES, UK_SERIES = "T10YIE", "GBRCPIALLMINMEI"
BILLION = 10**9

day = date.fromisoformat


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def weekdays(start: str, end: str) -> list[date]:
    dates = (day(start) + timedelta(n) for n in range((day(end) - day(start)).days + 1))
    return [d for d in dates if d.weekday() < 5]


def make_bar(
    ticker, local_time, close=10.0, volume=300_000, fetched="2026-02-01", zone=None
):
    """Build a bar at a local date or time. `zone` defaults to London or New York by ticker."""
    zone = zone or (
        "Europe/London" if ticker.upper().endswith(".L") else "America/New_York"
    )
    ts = datetime.fromisoformat(str(local_time)).replace(tzinfo=ZoneInfo(zone))
    return ticker, ts.astimezone(timezone.utc), zone, close, volume, utc(str(fetched))


def make_profile(ticker, info, fetched="2015-06-01"):
    """Build a profile row. `info` is a dict to serialize as JSON, or a raw string."""
    return ticker, utc(fetched), json.dumps(info) if isinstance(info, dict) else info


def make_macro_file(file_id, series_id, body, fetched="2026-02-01", status=200):
    """Build a macro download row. `body` is a dict of values by date, or a raw string."""
    if isinstance(body, dict):
        body = "DATE,VALUE\n" + "".join(
            f"{obs_date},{value}\n" for obs_date, value in body.items()
        )
    return file_id, series_id, utc(fetched), status, body


def make_rate(rate_date, value, fetched="2026-02-01", currency="GBP"):
    return currency, day(rate_date), value, utc(fetched)


def macro_files(us=None, uk=None):
    us = us or dict.fromkeys(weekdays("2015-12-01", "2026-01-31"), 2.0)
    uk = uk or {"2015-10-01": 99.0, "2015-11-01": 100.0}
    return [make_macro_file(1, US_SERIES, us), make_macro_file(2, UK_SERIES, uk)]


def as_arrow(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    return pa.table(columns, schema=arrow_schema)


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables. By default, every ticker with bars is a listed large-cap company."""
    tickers = sorted({row[0] for row in tables.get("price_bars", [])})
    large_cap_info = {"sector": "Energy", "marketCap": 20 * BILLION}
    defaults = {
        "price_bars": [],
        "bar_files": [],
        "instrument_profiles": [
            make_profile(ticker, large_cap_info) for ticker in tickers
        ],
        "macro_files": macro_files(),
        "ticker_list": [(ticker,) for ticker in tickers],
        "sector_overrides": [],
        "exchange_rates": [make_rate("2015-12-01", 1.0)],
        "sector_quotas": [("US", "Energy", 3), ("UK", "Energy", 2), ("ETF", "ETF", 2)],
    }
    data_dir.mkdir(exist_ok=True)
    for name, rows in {**defaults, **tables}.items():
        pq.write_table(
            as_arrow(getattr(schemas, name.upper()), rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last and with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of `column`, sorted by the `order_by` column."""
    return [row[1] for row in collect_rows(df, order_by, column)]
