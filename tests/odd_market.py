"""A small synthetic ten-year market dataset with edge cases that exercise every rule.

The error messages and malformed files are invented for the tests.
"""

import math
import random
from datetime import timedelta

from tests.feeds import (
    BILLION,
    UK_SERIES,
    US_SERIES,
    make_bar,
    make_macro_file,
    make_profile,
    make_rate,
    utc,
    weekdays,
)

DAYS = weekdays("2015-12-01", "2026-01-16")

# Sector and market cap in billions. Includes ties, threshold values, and sectors without a quota.
FIRMS = {
    "AAA": ("Energy", 40),
    "AAA-B": ("Energy", 40),
    "ALB": ("Energy", 30),
    "CCC": ("Energy", 15),
    "DDD": ("Energy", 14.9),
    "FLAT": ("Utilities", 20),
    "THIN": ("Utilities", 20),
    "MUTE": ("Utilities", 20),
    "NOSEC": (None, 50),
    "ÉTÉ": (' Odd, "quoted"\n', 50),
    "AAA.L": ("Energy", 3.5),
    "BBB.l": ("Energy", 9),
    "NOSEC.L": (None, 9),
    "TECH.L": ("Technology", 9),
    "UNLISTED": ("Energy", 90),
}
FUNDS = {"BENCHX": 500, "FUND": None, "FUND.L": 1, "ZFUND": None}
TICKER_DAY_RANGES = {
    "OLD": (0, 400),
    "MID": (370, 900),
    "NEW": (875, 2000),
    "BRIEF": (100, 102),
}
QUOTAS = [
    ("US", "Energy", 2),
    ("US", "Utilities", 2),
    ("US", "Healthcare", 0),
    ("UK", "Energy", 1),
    ("UK", "Utilities", 4),
    ("ETF", "ETF", 2),
]
OVERRIDES = [
    *((fund, "ETF", 1) for fund in FUNDS),
    ("FUND", "ETF", 1),
    ("FUND", "Energy", 1),
    ("FUND", "ETF", 5),
    ("CCC", "Energy", 2),
    ("MID", "Utilities", 2),
    ("nobody", "Energy", 3),
]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    all_tickers = [
        *FIRMS,
        *FUNDS,
        *TICKER_DAY_RANGES,
        "SUNDAY",
        "TOKYO",
        "FAILED",
        "GHOST",
    ]
    entries = [ticker for ticker in all_tickers if ticker != "UNLISTED"]
    entries += ["AAA", "aaa", " AAA", "UNKNOWN", "AAA\n", "", "été", None, None]
    return {
        "price_bars": _generate_bars(rng),
        "bar_files": _generate_bar_files(),
        "instrument_profiles": _generate_profiles(rng),
        "macro_files": _generate_macro_files(rng),
        "ticker_list": [(entry,) for entry in entries],
        "sector_overrides": OVERRIDES,
        "sector_quotas": QUOTAS,
        "exchange_rates": _generate_exchange_rates(rng),
    }


def _generate_bars(rng: random.Random) -> list[tuple]:
    market_returns = [rng.gauss(0, 0.01) for _ in DAYS]

    def simulate_path(idiosyncratic_vol: float) -> list[tuple[float, int]]:
        price, path = 100.0, []
        for market_return in market_returns:
            price *= math.exp(market_return + rng.gauss(0, idiosyncratic_vol))
            path.append((round(price, 3), rng.randrange(200, 900) * 1000))
        return path

    paths = {ticker: simulate_path(0.02) for ticker in (*FIRMS, *FUNDS)}
    paths |= {
        "AAA": simulate_path(0.001),
        "AAA-B": simulate_path(0.001),
        "BENCHX": simulate_path(0.008),
    }
    paths |= dict.fromkeys(TICKER_DAY_RANGES, simulate_path(0.02))
    paths["FLAT"] = [(7.0, 900_000)] * len(DAYS)
    paths["THIN"] = [(close, 1000) for close, _ in paths["THIN"]]
    paths["MUTE"] = [(close, None) for close, _ in paths["MUTE"]]

    bars = []
    for ticker, path in paths.items():
        for day_index in range(*TICKER_DAY_RANGES.get(ticker, (0, len(DAYS)))):
            if not (ticker == "ALB" and 1000 <= day_index < 1070):
                bars += _generate_bars_for_day(rng, ticker, day_index, *path[day_index])
    bars += [
        make_bar("SUNDAY", "2020-06-07"),
        make_bar("FAILED", "2020-06-08"),
        make_bar("GHOST", "2020-06-08"),
    ]
    bars += [
        make_bar("TOKYO", date, zone="Asia/Tokyo")
        for date in weekdays("2015-12-28", "2016-02-03")
    ]
    bars += [make_bar("CCC", "2019-03-04", 1e6, fetched="2025-12-15")]
    bars += [make_bar("BENCHX", "2021-05-03", fetched="2021-05-04")] * (len(bars) // 4)
    rng.shuffle(bars)
    return bars


def _generate_bars_for_day(
    rng: random.Random, ticker: str, day_index: int, close: float, volume: int
) -> list:
    """Return the rows for one trading day, usually a single valid bar."""
    date = DAYS[day_index]
    fetch_date = (date.replace(day=28) + timedelta(4)).replace(day=1)
    valid_bar = make_bar(ticker, date, close, volume, fetch_date)
    late_fetch_date = fetch_date + timedelta(rng.randrange(1, 900))
    match rng.randrange(200):
        case 0 | 1:
            return []
        case 2:
            return [valid_bar, valid_bar]
        case 3:
            invalid_close = rng.choice([None, math.nan, math.inf, 0.0, -1.0])
            return [
                valid_bar,
                make_bar(ticker, date, invalid_close, volume, late_fetch_date),
            ]
        case 4:
            return [
                make_bar(
                    ticker,
                    date,
                    close,
                    volume and rng.choice([None, 0, -1]),
                    fetch_date,
                )
            ]
        case 5:
            return [
                valid_bar,
                make_bar(ticker, f"{date} 20:30", close, volume and 5, fetch_date),
            ]
        case 6:
            return [make_bar(ticker, date, close, volume, late_fetch_date)]
    return [valid_bar]


def _generate_profiles(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker, (sector, size) in FIRMS.items():
        for year in range(2016, 2025):
            historical_info = {
                "sector": rng.choice([sector, sector, "Utilities"]),
                "marketCap": str(rng.choice([1, 20, 60]) * BILLION),
                "dividendYield": rng.choice([None, 1.5, 1.5, "N/A"]),
            }
            rows.append(
                make_profile(
                    ticker, historical_info, f"{year}-0{rng.randrange(1, 9)}-01"
                )
            )
        rows.append(
            make_profile(
                ticker, {"sector": sector, "marketCap": size * BILLION}, "2025-06-30"
            )
        )
    for ticker, size in FUNDS.items():
        fund_info = {
            "totalAssets": size and size * BILLION,
            "marketCap": 5,
            "top": {"sector": "Energy"},
        }
        rows.append(make_profile(ticker, fund_info))
    rows += [
        make_profile(ticker, {}) for ticker in (*TICKER_DAY_RANGES, "SUNDAY", "TOKYO")
    ]
    for day_of_month, invalid_info in enumerate(
        [None, "", "[]", "try later", '{"sector": "Ener'], start=1
    ):
        rows += [
            make_profile(ticker, invalid_info, f"2025-12-0{day_of_month}")
            for ticker in ("FAILED", "AAA")
        ]
    return rows + rows[::7]


def _generate_macro_files(rng: random.Random) -> list[tuple]:
    us_values = {
        date: "." if rng.random() < 0.05 else round(rng.uniform(1, 3), 2)
        for date in DAYS[30:-20]
    }
    uk_values = {
        f"{2015 + n // 12}-{n % 12 + 1:02}-01": round(100 + n + rng.random(), 1)
        for n in range(130)
    }
    uk_values["2019-04-01"] = "NaN"
    early_us_values = dict(list(us_values.items())[:600])
    reordered_csv = "level , Date ,note\r\n" + "".join(
        f"{v}, {d}T00:00+01:00\r\n" for d, v in uk_values.items()
    )
    return [
        make_macro_file(9, US_SERIES, early_us_values, "2018-06-01"),
        make_macro_file(
            8,
            US_SERIES,
            {**early_us_values, DAYS[40]: 9.5, DAYS[41]: ""},
            "2019-01-01 12:00",
        ),
        make_macro_file(7, US_SERIES, {DAYS[40]: "."}, "2020-01-01"),
        make_macro_file(5, US_SERIES, early_us_values, "2025-12-20"),
        make_macro_file(6, US_SERIES, us_values, "2025-12-20"),
        make_macro_file(4, US_SERIES, {"2025-02-30": 1}, "2026-01-05"),
        make_macro_file(3, US_SERIES, early_us_values, "2026-01-06", status=503),
        make_macro_file(
            11, UK_SERIES, reordered_csv + "  \r\n150,2018-01-01", "2025-11-20"
        ),
        *(
            make_macro_file(20 + n, UK_SERIES, "<html>\n</html>", "2026-01-02")
            for n in range(5)
        ),
        make_macro_file(12, UK_SERIES, None),
        make_macro_file(
            13,
            "QUARTERLY",
            {"2024-01-01": ".", "2024-04-01": "1e2", "2024-10-01": ".5"},
        ),
        make_macro_file(14, "BARE", "DATE,BARE\n"),
    ]


def _generate_exchange_rates(rng: random.Random) -> list[tuple]:
    """Generate rates where GBP starts late, misses some month ends and ends before other currencies."""
    quote_dates = [*DAYS[400:900], *DAYS[960:-60]]
    gbp_rates = [
        make_rate(str(date), round(rng.uniform(0.9, 1.4), 4), "2025-11-01")
        for date in quote_dates
    ]
    invalid_values = (None, math.nan, math.inf, 0.0, -1.0)
    invalid_rates = [
        make_rate(str(date), invalid_values[n % len(invalid_values)])
        for n, date in enumerate(DAYS[::7])
    ]
    revised_rates = [
        make_rate(str(date), 1.5, "2026-01-01") for date in quote_dates[::11]
    ]
    other_rates = [
        make_rate("2015-12-01", 0.012, currency="GBp"),
        make_rate("2026-01-16", 7.0, currency="ZZZ"),
    ]
    return [*gbp_rates, *gbp_rates[:5], *invalid_rates, *revised_rates, *other_rates]


def _generate_bar_files() -> list[tuple]:
    header = "Date,Open,Close,Volume\n"
    lines = [
        "2026-01-20 00:00:00-05:00,1,11.5,1200.9",
        "2026-01-20 00:00:00-05:00,1,12.5,-1",
        "2024-07-01 00:00:00-04:00,1,inf,",
        "2024-02-30 00:00:00-05:00,1,2,3",
        "2024-07-02,1,2,3",
        "2024-07-03 00:00:00-04:00,1,2",
    ]
    london_csv = " volume, DATE ,close\r\n\r\n7,2024-07-01 00:00:00+01:00,-2\r\n"
    return [
        (1, "AAA", utc("2030-01-01"), header + "\n".join(lines)),
        (2, "AAA", utc("2016-01-01"), header + "2020-07-01 00:00:00-04:00,1,2,3"),
        (3, "AAA.L", utc("2030-01-01"), london_csv),
        (4, "AAA", utc("2030-01-02"), None),
        (5, "AAA", utc("2030-01-02"), "Date,Close\n2024-07-01 00:00:00-04:00,1"),
    ]
