"""Individual load checks that run directly on the inputs, without a stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketpanel.config import STUDY_PERIOD, Period
from marketpanel.plans.audit.jobs import ingest_summary
from marketpanel.plans.audit.load import findings
from marketpanel.plans.panel.load import Load
from marketpanel.sources.inputs import Data, Inputs


def audit_missing_tickers(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """List the entries of the ticker list that cannot be loaded."""
    return _get_failing_tickers("missing", Inputs(spark, data), period)


def audit_unexpected_tickers(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """List the tickers that could be loaded but are not in the ticker list."""
    return _get_failing_tickers("unexpected", Inputs(spark, data), period)


def audit_unknown_sectors(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """List the tickers that would be loaded with an unknown sector."""
    return _get_failing_tickers("unknown_sector", Inputs(spark, data), period)


def market_counts_regex(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count UK and other tickers using the loose regex, which treats any inner "L" as London."""
    totals = ingest_summary(spark, data, period=period)
    return totals.select("n_uk_loose", "n_other_loose").toDF("n_uk", "n_other")


def market_counts_suffix(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count UK and other tickers by their suffix."""
    return ingest_summary(spark, data, period=period).select("n_uk", "n_other")


def _get_failing_tickers(check_name: str, inputs: Inputs, period: Period) -> DataFrame:
    loadable_tickers = Load.read(inputs, period, listed_only=False).panel_tickers()
    audit_findings = findings(inputs.ticker_list(), loadable_tickers)
    return audit_findings.where(col("check_name") == check_name).select("ticker")
