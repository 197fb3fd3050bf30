"""Test reading inputs in every supported format, and CSV export and import."""

import csv
import itertools
from dataclasses import replace

import pytest

from marketpanel import InputError, Inputs, Locations, StoreError
from marketpanel.plans.ingest import jobs as ingest
from marketpanel.sources import schemas
from marketpanel.sources.csv_exchange import export_csv, import_csv, read_csv
from tests.feeds import UK_SERIES, US_SERIES, make_bar, day, collect_rows, utc


@pytest.fixture
def located(land, tmp_path):
    """Provide a helper that writes a file and returns Locations with one input pointing to it."""

    def write_input(input_name, file_name, text):
        (tmp_path / file_name).write_bytes(text.encode())
        return replace(
            Locations.under(land()), **{input_name: str(tmp_path / file_name)}
        )

    return write_input


def test_reads_ticker_list_from_csv(spark, located):
    text = '\ufeffName,Ticker\r\n"One, Inc.",AAA\r\nTwo, bb.l\r\nThree,\r\nFour,007\r\n'
    ticker_list = Inputs(spark, located("ticker_list", "list.csv", text)).ticker_list()
    assert collect_rows(ticker_list) == [(" bb.l",), ("007",), ("AAA",), (None,)]


def test_missing_ticker_list_or_column_raises_descriptive_error(spark, located):
    locations = located("ticker_list", "list.csv", "Symbol\nAAA\n")
    with pytest.raises(InputError, match="no Ticker column"):
        Inputs(spark, locations).ticker_list()
    with pytest.raises(InputError, match="ticker_list is missing"):
        Inputs(spark, replace(locations, ticker_list="/nowhere/list.csv")).ticker_list()


def test_parquet_input_with_missing_columns_fails_schema_check(spark, land):
    locations = Locations.under(land())
    Inputs(spark, locations).check("ticker_list", "sector_overrides")
    invalid_locations = replace(locations, sector_overrides=locations.ticker_list)
    with pytest.raises(InputError, match=r"lacks the columns \['sector', 'priority'\]"):
        Inputs(spark, invalid_locations).check("ticker_list", "sector_overrides")


def test_raw_bar_downloads_can_replace_price_feed(spark, located, tmp_path):
    text = "Date,Open,Close,Volume\n2024-07-01 00:00:00+01:00,1,2.5,30\n"
    locations = located("bar_files", "AB-C.L.csv", text)
    ingest.downloaded_price_bars(spark, locations).write.parquet(str(tmp_path / "bars"))
    bars = ingest.daily_bars(
        spark, replace(locations, price_bars=str(tmp_path / "bars"))
    )
    assert collect_rows(bars.drop("fetched_at")) == [
        ("AB-C.L", day("2024-07-01"), 2.5, 30)
    ]


def test_reads_profiles_from_json_lines_with_nested_objects(spark, located):
    line = '{"ticker": "A", "fetched_at": "2024-01-01T00:00:00Z", "info": {"marketCap": 5}}\n'
    fields = ingest.profile_fields(
        spark, located("instrument_profiles", "p.jsonl", line)
    )
    assert collect_rows(fields) == [("A", utc("2024-01-01"), "Unknown", 0.0, 5)]


def test_macro_series_id_is_derived_from_file_name(spark, land, tmp_path):
    (tmp_path / f"{US_SERIES}.csv").write_text("observation_date,X\n2024-01-02,2.5\n")
    (tmp_path / f"{UK_SERIES}.csv").write_text(
        "DATE,X\n2024-01-01,100\n2024-02-01,101\n"
    )
    locations = replace(Locations.under(land()), macro_files=str(tmp_path / "*.csv"))
    assert collect_rows(ingest.macro_table(spark, locations)) == [
        (day("2024-01-01"), None, None),
        (day("2024-01-02"), 2.5, None),
        (day("2024-02-01"), None, 100.0),
    ]


def test_reads_bars_from_csv_with_crlf_line_endings(spark, located):
    text = (
        "ticker,ts,exchange_tz,close,volume,fetched_at\r\n"
        "A.L,2024-07-01T00:00:00+01:00,Europe/London,10.0,,2026-02-01T00:00:00Z\r\n"
    )
    bars = Inputs(spark, located("price_bars", "bars.csv", text)).price_bars()
    assert collect_rows(bars) == [make_bar("A.L", "2024-07-01", volume=None)]


def test_default_rules_apply_when_locations_are_unset(spark, land):
    locations = replace(
        Locations.under(land()), sector_overrides=None, sector_quotas=None
    )
    inputs = Inputs(spark, locations)
    quota_totals = inputs.sector_quotas().groupBy("market").sum("quota")
    assert collect_rows(quota_totals) == [("ETF", 20), ("UK", 50), ("US", 130)]
    override_counts = inputs.sector_overrides().groupBy("priority", "sector").count()
    assert collect_rows(override_counts) == [
        (1, "ETF", 20),
        (2, "Financial Services", 6),
        (3, "Technology", 1),
    ]


def test_csv_round_trip_preserves_edge_case_values(table, store):
    fragments = ["", " ", ",", '"', "\n", "\r", "\\", "#", "é", "\t"]
    combinations = sorted(
        {"".join(parts) for parts in itertools.product(fragments, repeat=3)}
    )
    strings = [None, "null", "text", *combinations]
    doubles = itertools.cycle([None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308])
    integers = itertools.cycle([2**63 - 1, None, -(2**63)])
    dates = itertools.cycle(
        [day("2024-02-29"), day("1500-01-01"), None, day("1970-01-01"), None]
    )
    schema = "text string, number double, whole bigint, date date, last string"
    df = table(
        schema, [*zip(strings, doubles, integers, dates, strings), (None,) * 5] * 2
    )
    for _ in range(2):
        export_csv(df, store.folder("export"), ["text"])
        imported = import_csv(store, store.folder("export"), "imported", schema)
        assert collect_rows(imported) == collect_rows(df)


def test_exported_rows_are_sorted_across_files(table, tmp_path, many_slices):
    rows = [(f"T{i * 37 % 100:02}",) for i in range(300)]
    export_csv(table("ticker string", rows), str(tmp_path / "export"), ["ticker"])
    files = sorted((tmp_path / "export").glob("*.csv"))
    lines = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [(line["ticker"],) for line in lines] == sorted(rows)


def test_export_never_overwrites_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(StoreError, match="other than an earlier export"):
            export_csv(table("ticker string", []), str(target), ["ticker"])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_round_trip_handles_empty_table(spark, table, tmp_path):
    export_csv(table(schemas.PANEL, []), str(tmp_path / "export"), ["ticker"])
    assert read_csv(spark, str(tmp_path / "export"), schemas.PANEL).isEmpty()


def test_import_rejects_header_mismatch_in_any_file(store, tmp_path):
    export_dir = tmp_path / "export"
    schema = "a string, b string"
    export_dir.mkdir()
    (export_dir / "1.csv").write_text("a,b\nlonger,line\n")
    import_csv(store, str(export_dir), "imported", schema)
    with pytest.raises(InputError, match="has the columns"):
        import_csv(store, str(export_dir), "imported", "b string, a string")
    (export_dir / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="2.csv"):
        import_csv(store, str(export_dir), "imported", schema)
    assert collect_rows(store.read("imported")) == [("longer", "line")]
