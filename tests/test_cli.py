"""Tests for the command-line interface."""

import pytest

from marketpanel import Store
from marketpanel.cli import available_jobs, main
from marketpanel.plans.panel import refresh
from tests.feeds import make_bar, collect_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in available_jobs())


def test_options_configure_period_screen_rules_and_store(spark, land, tmp_path):
    bars = [
        make_bar("A", "2024-01-02"),
        make_bar("SPY", "2024-01-02"),
        make_bar("B", "2024-01-03"),
    ]
    exit_code = main(
        ["universe_assets", "--data", land(price_bars=bars), "--standard-rules"]
        + [
            "--end",
            "2024-01-03",
            "--min-days",
            "1",
            "--output",
            str(tmp_path / "result"),
        ]
        + ["--store", str(tmp_path / "store"), "--database", "from_options"]
    )
    assert exit_code == 0
    for result_df in spark.table("from_options.universe_assets"), spark.read.load(
        f"{tmp_path}/result"
    ):
        assert collect_rows(result_df, "ticker", "sector") == [
            ("A", "Energy"),
            ("SPY", "ETF"),
        ]


def test_merges_named_delivery_from_custom_path(spark, land, tmp_path, capsys):
    data = land(price_bars=[make_bar("A", "2024-01-02")])
    delivery_path = (
        land(price_bars=[make_bar("A", "2024-01-03")]) + "/price_bars.parquet"
    )
    options = [
        "--data",
        data,
        "--price-bars",
        delivery_path,
        "--store",
        str(tmp_path / "store"),
    ]
    assert main(["panel_merge_delivery", *options, "--delivery", "monday"]) == 0
    stdout = capsys.readouterr().out
    assert "2024-01-03" in stdout and "2024-01-02" not in stdout
    assert refresh.applied_deliveries(Store(spark, str(tmp_path / "store"))) == [
        "monday"
    ]


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["ticker_list_check", "--data", str(tmp_path)]) == 1
    assert "ticker_list is missing" in capsys.readouterr().err
