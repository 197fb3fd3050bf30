"""Backtest target weights that are bought at month end and held through the following month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    isnull,
    product,
    try_divide,
    when,
    zeroifnull,
)

from marketpanel.operators.asof import calendar_window
from marketpanel.sources.scratch import materialize


def equal_weights(selection: DataFrame) -> DataFrame:
    """Assign equal weights to each month's assets."""
    weight = 1 / count("*").over(Window.partitionBy("month"))
    return selection.select("month", "ticker", weight.alias("weight"))


def compute_positions(weights: DataFrame, monthly_returns: DataFrame) -> DataFrame:
    """Add each position's next-month return (`ret`) and its weight after that month (`drifted`).

    If the return is missing, `ret` stays null and the position's value is unchanged.
    """
    forward_returns = monthly_returns.select(
        "ticker", add_months("month", -1).alias("month"), "ret"
    )
    end_value = col("weight") * (1 + zeroifnull("ret"))
    drifted_weight = try_divide(
        end_value, F.sum(end_value).over(Window.partitionBy("month"))
    )
    positions = weights.join(forward_returns, ["month", "ticker"], "left")
    return materialize(positions.withColumn("drifted", drifted_weight))


def compute_trades(positions: DataFrame) -> DataFrame:
    """Return each asset's weight before and after each rebalance, and the change as `trade`."""
    pre_trade = positions.select(
        add_months("month", 1).alias("month"),
        "ticker",
        col("drifted").alias("weight_before"),
    )
    post_trade = positions.select("month", "ticker", "weight")
    rebalanced = pre_trade.join(post_trade, ["month", "ticker"], "full").join(
        post_trade, "month", "left_semi"
    )
    return rebalanced.fillna(0.0).withColumn(
        "trade", col("weight") - col("weight_before")
    )


def compute_performance(positions: DataFrame) -> DataFrame:
    """Compute the return, turnover and compounded wealth for each holding month."""
    monthly_stats = positions.groupBy("month").agg(
        count("*").alias("n_assets"),
        count_if(isnull("ret")).alias("n_unpriced"),
        F.sum(col("weight") * zeroifnull("ret")).alias("ret"),
    )
    one_way_turnover = when(F.sum("weight_before") > 0, F.sum(F.abs("trade")) / 2)
    turnover = (
        compute_trades(positions)
        .groupBy("month")
        .agg(one_way_turnover.alias("turnover"))
    )
    return monthly_stats.join(turnover, "month").withColumns(
        {
            "month": add_months("month", 1),
            "wealth": product(1 + col("ret")).over(calendar_window("month")),
        }
    )
