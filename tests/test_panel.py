"""Tests for the standard load, corrected panels and incremental refresh."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from marketpanel import STUDY_PERIOD, Inputs, config
from marketpanel.plans.panel import refresh
from marketpanel.plans.panel.load import Load
from tests.feeds import (
    make_bar,
    day,
    macro_files,
    make_profile,
    collect_values,
)


class TestRefresh:
    """US macro data covers only two dates, so individual bars determine the forward fill."""

    MACRO = macro_files(us={"2024-01-10": 1.0, "2024-03-12": 3.0})
    FIRST = [
        make_bar("A", "2024-01-10"),
        make_bar("A", "2024-02-05"),
        make_bar("A", "2024-04-05"),
        make_bar("DROPPED", "2024-05-06"),
    ]

    @pytest.fixture
    def merge(self, spark, land, store):
        def merge_delivery(delivery_name, bars, size=1):
            tickers = ["A", "DROPPED"]
            input_data = land(
                price_bars=bars,
                macro_files=self.MACRO,
                ticker_list=list(zip(tickers)),
                instrument_profiles=[
                    make_profile(ticker, {"marketCap": size}) for ticker in tickers
                ],
            )
            rewritten_months = refresh.merge_delivery(
                store, delivery_name, Load.read(Inputs(spark, input_data), STUDY_PERIOD)
            )
            return [month.month for month in rewritten_months]

        return merge_delivery

    @staticmethod
    def stored(store, column="us_inflation_exp"):
        return collect_values(refresh.read_live_panel(store), column, "date")

    def test_late_bars_recompute_later_months_and_restore_dropped_ticker(
        self, merge, store
    ):
        assert merge("empty", []) == []
        assert merge("first", self.FIRST) == [1, 2, 4, 5]
        assert self.stored(store) == [1, 1, 1]
        late_bars = [make_bar("A", "2024-03-12"), make_bar("DROPPED", "2024-03-12")]
        assert merge("late", late_bars) == [3, 4, 5]
        assert merge("late", late_bars) == []
        assert self.stored(store) == [1, 1, 3, 3, 3, 3]
        assert refresh.applied_deliveries(store) == ["empty", "first", "late"]

    def test_failed_merge_resumes_and_new_profile_updates_existing_rows(
        self, merge, store
    ):
        merge("first", self.FIRST)
        duplicate_bars = [make_bar("A", "2024-04-05")]
        with mock.patch.object(refresh, "_rewrite_months", side_effect=OSError):
            with pytest.raises(OSError):
                merge("second", duplicate_bars)
        assert refresh.applied_deliveries(store) == ["first"]
        merge("second", duplicate_bars, size=2)
        assert self.stored(store, "aum") == [2, 2, 2, 2]
