"""Tests for feed parsing, with hand-computed expected values and synthetic malformed downloads."""

import math

import pytest

from marketpanel import InputError
from marketpanel.plans.ingest import bar_files, jobs, macro
from tests.feeds import (
    UK_SERIES,
    US_SERIES,
    make_bar,
    day,
    make_macro_file,
    macro_files,
    make_profile,
    collect_rows,
    utc,
    collect_values,
)


def test_deduplication_keeps_entire_latest_fetched_bar(spark, land):
    bars = [
        make_bar("A", "2024-01-02", 1.0, 10, "2024-02-01"),
        make_bar("A", "2024-01-02", math.nan, -1, "2024-03-01"),
        make_bar("A", "2024-01-03", 2.0, 20, "2024-02-01"),
        make_bar("A", "2024-01-03 15:00", 1.5, 0, "2024-02-01"),
    ]
    assert collect_rows(jobs.daily_bars(spark, land(price_bars=bars * 2))) == [
        ("A", day("2024-01-02"), None, None, utc("2024-03-01")),
        ("A", day("2024-01-03"), 1.5, 0, utc("2024-02-01")),
    ]


def test_defaults_apply_only_to_missing_keys(spark, land):
    cases = {
        "{}": ("Unknown", 0.0, 0),
        '{"marketCap": 5}': ("Unknown", 0.0, 5),
        '{"totalAssets": null, "marketCap": 5}': ("Unknown", 0.0, None),
        '{"totalAssets": 0, "marketCap": 5}': ("Unknown", 0.0, 0),
        '{"sector": null, "dividendYield": null}': (None, None, 0),
        '{"sector": 7, "dividendYield": true, "marketCap": [1]}': (None, None, None),
        '{"sector": "7", "dividendYield": "2.5", "marketCap": "1.9e1"}': ("7", 2.5, 19),
        '{"sector": "a", "sect\\u006fr": " b "}': (" b ", 0.0, 0),
        '{"Sector": "a", "inner": {"sector": "b"}}': ("Unknown", 0.0, 0),
        '{"marketCap": {"raw": 1, "raw": 2}, "sector": "a"}': ("a", 0.0, None),
        '{"marketCap": [{"a": {"b": 1, "b": 2}}], "sector": "{}"}': ("{}", 0.0, None),
        '{"dividendYield": 1e999, "marketCap": 9007199254740993}': (
            "Unknown",
            None,
            2**53 + 1,
        ),
    }
    data = land(instrument_profiles=[make_profile(info, info) for info in cases])
    assert {
        row[0]: row[2:] for row in collect_rows(jobs.profile_fields(spark, data))
    } == cases


def test_invalid_profiles_are_rejected_and_missing_fields_are_not_forward_filled(
    spark, land, store
):
    profiles = [
        make_profile("A", {"sector": "Energy", "marketCap": 1}, "2020-01-01"),
        make_profile("A", {"marketCap": 2}, "2021-01-01"),
        make_profile("A", '{"marketCap": 3', "2022-01-01"),
        make_profile("B", "[]"),
        make_profile("C", None),
    ]
    fields_df = jobs.profile_fields(
        spark, land(instrument_profiles=profiles), store=store
    )
    assert collect_rows(fields_df) == [("A", utc("2021-01-01"), "Unknown", 0.0, 2)]
    assert collect_rows(
        store.read(jobs.REJECTED_PROFILES_TABLE), "ticker", "reason"
    ) == [
        ("A", "malformed"),
        ("B", "not_an_object"),
        ("C", "empty"),
    ]


def test_hot_key_profile_history_preserves_versions_across_tasks(
    spark, land, many_slices
):
    profiles = [
        make_profile("A", {"marketCap": year // 10 % 2}, f"{year}-01-01")
        for year in range(1980, 2020)
    ]
    history_df = jobs.profile_history(spark, land(instrument_profiles=profiles))
    start_times = [utc(f"{year}-01-01") for year in (1980, 1990, 2000, 2010)]
    expected = list(
        zip([1, 2, 3, 4], start_times, [*start_times[1:], None], [0, 1, 0, 1])
    )
    assert (
        collect_rows(history_df, "version_no", "valid_from", "valid_to", "aum")
        == expected
    )


def test_macro_columns_are_resolved_across_header_variants(spark, land, store):
    files = [
        make_macro_file(1, "A", "observation_date,A\n2024-01-01,1\n\n2024-01-02"),
        make_macro_file(
            2, "A", "\r\n  \r\nx, date ,y\r\n 2 ,2024-01-01 10:00,3,surplus\r\n"
        ),
        make_macro_file(3, "A", "DATE,A\n2024-01-01,1", status=404),
        make_macro_file(4, "A", "DATE,A\n \n"),
        make_macro_file(5, "A", "DATE\n2024-01-01"),
        make_macro_file(6, "A", "A,DATE\n1,2024-01-01\n2"),
    ]
    assert collect_rows(
        jobs.macro_observations(spark, land(macro_files=files), store=store)
    ) == [
        (1, "A", 1, day("2024-01-01"), 1.0),
        (1, "A", 2, day("2024-01-02"), None),
        (2, "A", 1, day("2024-01-01"), 2.0),
    ]
    reasons = collect_values(store.read(macro.REJECTED_TABLE), "reason", "file_id")
    assert reasons == ["http_error", "empty", "no_value_column", "bad_date"]


def test_macro_table_lags_uk_cpi_by_one_observation_and_sorts_by_date(spark, land):
    uk_values = {"2024-05-01": 4, "2024-01-01": 1, "2024-02-01": ".", "2024-04-01": 3}
    macro_df = jobs.macro_table(
        spark, land(macro_files=macro_files({"2024-02-01": 2.5}, uk_values))
    )
    assert [tuple(row) for row in macro_df.collect()] == [
        (day("2024-01-01"), None, None),
        (day("2024-02-01"), 2.5, 1.0),
        (day("2024-04-01"), None, None),
        (day("2024-05-01"), None, 3.0),
    ]


def test_falls_back_to_valid_download_after_many_failures(spark, land):
    failed_downloads = [
        make_macro_file(10 + n, US_SERIES, "busy", "2027-01-01") for n in range(70)
    ]
    data = land(macro_files=macro_files({"2024-02-01": 2.5}) + failed_downloads)
    assert (day("2024-02-01"), 2.5, None) in collect_rows(jobs.macro_table(spark, data))
    assert (US_SERIES, 2.5) in collect_rows(
        jobs.macro_monthly(spark, data), "series_id", "value"
    )


def test_error_names_required_series_without_valid_file(spark, land):
    files = [
        make_macro_file(1, US_SERIES, {"2024-01-01": 1}),
        make_macro_file(2, UK_SERIES, "busy"),
    ]
    with pytest.raises(InputError, match=f"series {UK_SERIES} was"):
        jobs.macro_table(spark, land(macro_files=files))


def test_upsert_is_idempotent_and_quarantines_invalid_lines(spark, land, store):
    def make_bar_file(file_id, fetch_date, *lines):
        return file_id, "A", utc(fetch_date), "\n".join(["Date,Close,Volume", *lines])

    existing_bars = [
        make_bar("A", f"2024-01-0{n}", 1.0, 1, "2024-02-01") for n in (2, 3)
    ]
    files = [
        make_bar_file(
            1,
            "2024-02-01",
            "2024-01-02 00:00:00-05:00,5,5",
            "2024-03-04 00:00:00-05:00,6,6",
        ),
        make_bar_file(
            2,
            "2024-02-02",
            "cut",
            "Date,Close,Volume",
            "2024-01-03 00:00:00-05:00,0,7.9",
        ),
        make_bar_file(3, "2024-02-02"),
        (4, "A", utc("2024-02-02"), "try later"),
        (5, "A", utc("2024-02-02"), None),
    ]
    data = land(price_bars=existing_bars, bar_files=files)
    for _ in range(2):
        assert collect_rows(jobs.bars_upsert(spark, data, store=store)) == [
            ("A", day("2024-01-02"), 1.0, 1, utc("2024-02-01"), "kept"),
            ("A", day("2024-01-03"), None, 7, utc("2024-02-02"), "replaced"),
            ("A", day("2024-03-04"), 6.0, 6, utc("2024-02-01"), "inserted"),
        ]
    assert collect_rows(
        store.read(bar_files.QUARANTINE_TABLE), "file_id", "line_no", "reason"
    ) == [
        (2, 1, "field_count"),
        (2, 2, "bad_date"),
        (3, None, "no_data_lines"),
        (4, None, "missing_column"),
        (5, None, "empty"),
    ]
