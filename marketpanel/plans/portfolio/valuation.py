"""Daily valuation of portfolios rebalanced at month end, net of transaction costs.

Costs are proportional, so each holding period is valued independently, per dollar invested. The
only sequential step is the cumulative product of the resulting growth factors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    months_between,
    product,
    sequence,
    when,
    zeroifnull,
)

from marketpanel.config import Period
from marketpanel.functions.dates import month_start
from marketpanel.operators.rows import stack
from marketpanel.plans.ingest.bars import ticker_window
from marketpanel.plans.ingest.rates import dollar_close, with_dollar_rate
from marketpanel.sources.scratch import materialize

STARTING_CASH = 1_000_000.0
COST_RATE = 0.001
# Costs below this are rounding error and are reported as 0.
MIN_COST = 1e-6


def build_daily_prices(
    closes: DataFrame, gbp_quotes: DataFrame, period: Period
) -> DataFrame:
    """Forward-fill each ticker's close to every calendar day in the period, as a USD `price`."""
    valid_until = least(lead("date").over(ticker_window()), lit(period.end))
    intervals = closes.withColumns(
        {"beyond": valid_until, "first": greatest("date", lit(period.start))}
    )
    day_offset = explode(sequence(lit(0), datediff("beyond", "first") - 1))
    daily = intervals.where(col("first") < col("beyond")).withColumn("age", day_offset)
    daily = daily.select("ticker", date_add("first", col("age")).alias("date"), "close")
    with_rates = with_dollar_rate(daily, gbp_quotes, "date", "rate").where(
        isnotnull("rate")
    )
    return with_rates.select("ticker", "date", dollar_close("rate").alias("price"))


def values(
    targets: dict[str, DataFrame], prices: DataFrame, period: Period
) -> DataFrame:
    """Compute each strategy's daily `value`, net of that day's `cost`, and its running `peak`.

    Each strategy's targets have `month`, `ticker` and `weight` columns. On the last day of a month,
    the strategy reallocates its full value across the targets with a positive weight and a price.
    If there are none, it keeps its existing holdings.
    """
    purchases = materialize(_price_purchases(targets, prices))
    holding_values = _value_holdings_per_dollar(purchases, prices, period)
    target_weights = purchases.select("strategy", "date", "ticker", "weight")
    positions = holding_values.join(
        target_weights, ["strategy", "date", "ticker"], "full"
    )
    growth = coalesce(
        F.sum("worth").over(Window.partitionBy("strategy", "date")), lit(1.0)
    )
    traded_value = F.abs(zeroifnull("weight") * col("growth") - zeroifnull("worth"))
    daily = (
        positions.withColumn("growth", growth)
        .groupBy("strategy", "date")
        .agg(
            F.max("growth").alias("growth"),
            when(count("weight") > 0, COST_RATE * F.sum(traded_value)).alias("fee"),
        )
    )

    calendar = prices.sparkSession.range((period.end - period.start).days).select(
        explode(lit(list(targets))).alias("strategy"),
        date_add(lit(period.start), col("id").cast("int")).alias("date"),
    )
    strategy_window = Window.partitionBy("strategy").orderBy("date")
    net_growth = coalesce("growth", lit(1.0)) - zeroifnull("fee")
    preceding_window = strategy_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_growth = product(when(isnotnull("fee"), net_growth)).over(
        preceding_window
    )
    daily = calendar.join(daily, ["strategy", "date"], "left")
    daily = daily.withColumn(
        "invested", STARTING_CASH * coalesce(cumulative_growth, lit(1.0))
    )
    value = col("invested") * net_growth
    cost = col("invested") * col("fee")
    return daily.select(
        "strategy",
        "date",
        value.alias("value"),
        when(cost >= MIN_COST, cost).otherwise(0.0).alias("cost"),
        F.max(value).over(strategy_window).alias("peak"),
    )


def _price_purchases(targets: dict[str, DataFrame], prices: DataFrame) -> DataFrame:
    rebalance_date = last_day("month").alias("date")
    all_targets = stack(
        df.select(lit(strategy).alias("strategy"), rebalance_date, "ticker", "weight")
        for strategy, df in targets.items()
    )
    priced_targets = all_targets.where(col("weight") > 0).join(
        prices, ["ticker", "date"]
    )
    total_weight = F.sum("weight").over(Window.partitionBy("strategy", "date"))
    return priced_targets.withColumn("weight", col("weight") / total_weight)


def _value_holdings_per_dollar(
    purchases: DataFrame, prices: DataFrame, period: Period
) -> DataFrame:
    """Compute each holding's daily `worth` after purchase, up to and including the next trade."""
    next_trade = lead("date").over(Window.partitionBy("strategy").orderBy("date"))
    n_months = months_between(
        month_start(coalesce(next_trade, lit(period.end))), month_start()
    )
    rebalances = (
        purchases.select("strategy", "date").distinct().withColumn("n_months", n_months)
    )
    month_offset = explode(sequence(lit(1), col("n_months").cast("int")))
    holdings = (
        purchases.join(rebalances, ["strategy", "date"])
        .withColumn("later", month_offset)
        .select(
            "strategy",
            "ticker",
            add_months(month_start(), col("later")).alias("month"),
            (col("weight") / col("price")).alias("shares"),
        )
    )
    priced_holdings = holdings.join(
        prices.withColumn("month", month_start()), ["ticker", "month"]
    )
    market_value = (col("shares") * col("price")).alias("worth")
    return priced_holdings.select("strategy", "date", "ticker", market_value)
