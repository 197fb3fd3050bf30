"""Exchange rate ingestion and USD conversion for London-listed tickers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from marketpanel.functions.numbers import finite_or_null
from marketpanel.functions.tickers import is_uk
from marketpanel.operators.asof import join_as_of
from marketpanel.operators.rows import latest_per_key
from marketpanel.sources.scratch import materialize

POUND = "GBP"
PENCE_PER_POUND = 100


def get_rejected_rates(raw_rates: DataFrame) -> DataFrame:
    """Return the invalid rate records, each with its rejection `reason`."""
    return raw_rates.withColumn("reason", _rejection_reason()).where(
        isnotnull("reason")
    )


def get_latest_quotes(raw_rates: DataFrame) -> DataFrame:
    """Return the most recently fetched valid rate per currency and date.

    Invalid records are filtered out first, so they never replace an earlier valid rate.
    """
    valid_rates = raw_rates.where(_rejection_reason().isNull())
    return latest_per_key(valid_rates, ["currency", "date"], ["fetched_at"]).drop(
        "fetched_at"
    )


def forward_fill_rates(raw_rates: DataFrame) -> DataFrame:
    """Forward-fill daily rates from each currency's first quote to the last quote date overall."""
    quotes = materialize(get_latest_quotes(raw_rates))
    next_date = lead("date").over(Window.partitionBy("currency").orderBy("date"))
    end_date = coalesce(date_sub(next_date, 1), quotes.agg(F.max("date")).scalar())
    intervals = quotes.withColumn("oldest", datediff(end_date, "date"))
    exploded = intervals.withColumn("age", explode(sequence(lit(0), "oldest")))
    fill_date = date_add("date", col("age")).alias("date")
    return exploded.select(
        "currency", fill_date, "rate", col("date").alias("rate_date")
    )


def get_gbp_quotes(raw_rates: DataFrame) -> DataFrame:
    """Return the latest GBP quotes. The result is small, with at most one row per date."""
    return materialize(
        get_latest_quotes(raw_rates.where(col("currency") == POUND)).select(
            "date", "rate"
        )
    )


def with_dollar_rate(
    df: DataFrame, gbp_quotes: DataFrame, date_col: Column | str, rate_col: str
) -> DataFrame:
    """Add the USD rate as of `date_col`. UK tickers get null before the first GBP quote."""
    joined = join_as_of(df, gbp_quotes.toDF("date", rate_col), [rate_col], date_col)
    return joined.withColumn(rate_col, when(is_uk(), col(rate_col)).otherwise(1.0))


def dollar_close(rate_col: str) -> Column:
    """Convert `close` to USD. London closes are in pence, although AUM is in pounds."""
    close = col("close")
    return when(is_uk(), close / PENCE_PER_POUND * col(rate_col)).otherwise(close)


def _rejection_reason() -> Column:
    rate = col("rate")
    return (
        when(rate.isNull(), "missing")
        .when(finite_or_null(rate).isNull(), "not_finite")
        .when(rate <= 0, "not_positive")
    )
