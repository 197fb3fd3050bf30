"""Daily, monthly and average returns computed from current closing prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    month,
    product,
    sequence,
    when,
    year,
)

from marketpanel.config import Period
from marketpanel.functions.dates import month_start, in_period
from marketpanel.functions.tickers import market
from marketpanel.operators.asof import broadcast_calendar
from marketpanel.plans.ingest.bars import ticker_window


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add the previous price date and the return since then; both null on a ticker's first day."""
    return closes.withColumns(
        {
            "prev_date": lag("date").over(ticker_window()),
            "ret": col("close") / lag("close").over(ticker_window()) - 1,
        }
    )


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Compute returns between each ticker's consecutive closes, regardless of date gaps."""
    returns = with_daily_return(closes).where(isnotnull("prev_date"))
    return returns.select("ticker", "date", "prev_date", "ret")


def aggregate_month_ends(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the price count, last close and its date, and `extra_aggs` per ticker and month."""
    price_date = when(isnotnull("close"), col("date"))
    return bars.groupBy("ticker", month_start().alias("month")).agg(
        count("close").alias("n_days"),
        F.max(price_date).alias("last_date"),
        max_by("close", price_date).alias("close"),
        *extra_aggs,
    )


def value_at_month_offset(column: str, offset: int) -> Column:
    """Return the ticker's value exactly `offset` calendar months from this row, or null if none."""
    month_index = year("month") * 12 + month("month")
    window = (
        Window.partitionBy("ticker").orderBy(month_index).rangeBetween(offset, offset)
    )
    return first(column).over(window)


def compute_monthly_returns(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add monthly returns to `aggregate_month_ends`. No return spans a month without prices."""
    return aggregate_month_ends(bars, *extra_aggs).withColumn(
        "ret", col("close") / value_at_month_offset("close", -1) - 1
    )


def align_to_shared_calendar(priced_bars: DataFrame) -> DataFrame:
    """Forward-fill gaps between each ticker's prices, on dates when any ticker traded."""
    # Filter up front: the join below would infer this on one side only, preventing scan reuse.
    priced_bars = priced_bars.where(isnotnull("date"))
    calendar = broadcast_calendar(priced_bars.select("date").distinct())
    n_days = coalesce(datediff(lead("date").over(ticker_window()), "date"), lit(1))
    intervals = priced_bars.withColumn("n_days", n_days).withColumnRenamed(
        "date", "price_date"
    )
    exploded = intervals.withColumn("age", explode(sequence(lit(0), col("n_days") - 1)))
    filled = exploded.withColumn("date", date_add("price_date", col("age")))
    volume = when(col("age") == 0, col("volume")).otherwise(0)
    return filled.join(calendar, "date", "left_semi").select(
        "ticker", "date", "close", "price_date", volume.alias("volume")
    )


def mean_returns_by_survival(
    current_bars: DataFrame, period: Period, min_days: int
) -> DataFrame:
    """Average monthly returns for survivors (at least `min_days` bars in `period`) and the rest."""
    monthly = compute_monthly_returns(
        current_bars, count_if(in_period(col("date"), period)).alias("n_bars")
    )
    is_survivor = F.sum("n_bars").over(Window.partitionBy("ticker")) >= min_days
    returns = monthly.withColumn("survivor", is_survivor).where(isnotnull("ret"))
    return returns.groupBy("month").agg(
        count_if("survivor").alias("n_survivors"),
        count_if(~col("survivor")).alias("n_others"),
        avg(when(col("survivor"), col("ret"))).alias("mean_survivors"),
        avg(when(~col("survivor"), col("ret"))).alias("mean_others"),
        avg("ret").alias("mean_all"),
    )


def sector_indices(monthly_returns: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute equal-weighted monthly returns and a base-100 index per market and sector."""
    constituents = assets.select("ticker", market().alias("market"), "sector")
    returns = monthly_returns.where(isnotnull("ret")).join(constituents, "ticker")
    mean_returns = returns.groupBy("market", "sector", "month").agg(
        count("*").alias("n_tickers"), avg("ret").alias("ret")
    )
    cumulative_window = Window.partitionBy("market", "sector").orderBy("month")
    return mean_returns.withColumn(
        "index_level", 100 * product(1 + col("ret")).over(cumulative_window)
    )
