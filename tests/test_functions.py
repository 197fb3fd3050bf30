"""Tests for column expressions, with hand-computed expected values."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from marketpanel import Period
from marketpanel.functions import dates, numbers, tickers
from marketpanel.functions.json_text import parse_object_entries
from marketpanel.sources import schemas
from tests.feeds import make_bar, day, collect_rows, utc


@pytest.fixture
def check(table):
    """Return a helper asserting that a column function maps each `text` to its expected value."""

    def assert_results(column_fn, expected):
        input_df = table("text string", [(text,) for text in expected])
        assert (
            dict(collect_rows(input_df.withColumn("value", column_fn(col("text")))))
            == expected
        )

    return assert_results


def test_parse_number_accepts_only_finite_decimals(check):
    valid = {
        "1.5": 1.5,
        "-1.5": -1.5,
        ".5": 0.5,
        "2.": 2.0,
        "1E+9": 1e9,
        "+3": 3.0,
        "1e-999": 0.0,
    }
    invalid = [
        ".",
        "",
        "NaN",
        "inf",
        "#N/A",
        "1e999",
        "1d",
        "0x10",
        " 1",
        "1\n",
        "١",
        "1e",
        None,
    ]
    check(numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_whole_number_truncates_toward_zero_and_keeps_64_bit_precision(check):
    valid = {
        "1200.9": 1200,
        "-1200.9": -1200,
        "1.5e10": 15_000_000_000,
        "1e-999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "-9223372036854775809",
        "1e30",
        "1e999",
        "N/A",
        None,
    ]
    check(numbers.parse_whole_number, valid | dict.fromkeys(invalid))


def test_parse_day_ignores_time_and_offset(check):
    valid = ["2024-02-29", "2024-02-29 23:00:00-08:00", "2024-02-29Tanything"]
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29x",
        "0000-01-01",
        "",
        None,
    ]
    check(
        dates.parse_day,
        dict.fromkeys(valid, day("2024-02-29")) | dict.fromkeys(invalid),
    )


def test_parse_instant_requires_full_timestamp_format(check):
    invalid = [
        "2024-07-01",
        "2024-07-01T00:00:00+01:00",
        "2024-07-01 24:00:00+01:00",
        "2024-07-01 00:00:60+01:00",
        "2024-07-01 00:00:00+01:60",
    ]
    valid = {"2024-07-01 00:00:00+01:00": utc("2024-06-30 23:00")}
    check(dates.parse_instant, valid | dict.fromkeys(invalid))


def test_utc_date_precedes_exchange_date_for_london_summer_bar(table):
    rows = [
        make_bar("A.L", "2024-07-01"),
        make_bar("B.L", "2024-02-01"),
        make_bar("C", "2024-07-01 21:00"),
        make_bar("D", "1969-07-01", zone="Asia/Kolkata"),
    ]
    dates_df = table(schemas.PRICE_BARS, rows).select(
        "ticker",
        dates.to_utc_date("ts").alias("utc"),
        dates.to_exchange_date().alias("own"),
    )
    assert [
        (str(utc_date), str(exchange_date))
        for _, utc_date, exchange_date in collect_rows(dates_df)
    ] == [
        ("2024-06-30", "2024-07-01"),
        ("2024-02-01", "2024-02-01"),
        ("2024-07-02", "2024-07-01"),
        ("1969-06-30", "1969-07-01"),
    ]


def test_uk_suffix_check_differs_from_loose_pattern_match(check):
    check(
        lambda _: tickers.is_uk("text"),
        {"BC.L": True, "BC.l": True, "ABLC": False, "L": False},
    )
    check(
        lambda _: tickers.matches_uk_pattern("text"),
        {
            "BC.L": True,
            "BC.l": False,
            "ABLC": True,
            "LBC": False,
            "\nL": False,
            "\rL": True,
        },
    )


def test_json_object_detection_matches_strict_parser(check):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except (TypeError, ValueError):
            return False

    # Fuzz a synthetic JSON document with single-character mutations.
    valid_json = (
        '{"a": [1, -2.5e3, {"b": null}], "a": "x\\n\\u00e9", "c": {"d": true, "d": {}}}'
    )
    rng = random.Random(0)
    texts = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{}",
        " {}\n",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]} x",
    ]
    texts += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"seal": {}}',
        '{}],"items":[{}',
        valid_json,
    ]
    for _ in range(1500):
        pos = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:pos]
            + rng.choice([*'{}[]",:\\\t0x', ""])
            + valid_json[pos + rng.randrange(2) :]
        )
    check(
        lambda text: parse_object_entries(text).isNotNull(),
        {text: is_json_object(text) for text in texts},
    )


@pytest.mark.parametrize("numbers", [[], [2], [1, 2, 3, 7, 11, 12]])
def test_in_months_filters_dates_by_any_set_of_months(table, numbers):
    days = [day("2023-12-01") + timedelta(n) for n in range(430)]
    months = [day(f"2024-{month_number:02}-01") for month_number in numbers]
    matched_df = table("date date", zip(days)).where(dates.in_months("date", months))
    assert collect_rows(matched_df) == [
        (date,) for date in days if date.replace(day=1) in months
    ]


def test_period_includes_months_ending_within_it():
    period = Period(day("2020-11-15"), day("2021-02-10"))
    assert period.months() == [day("2020-11-01"), day("2020-12-01"), day("2021-01-01")]
    with pytest.raises(ValueError, match="holds no day"):
        Period(day("2020-01-01"), day("2020-01-01"))
