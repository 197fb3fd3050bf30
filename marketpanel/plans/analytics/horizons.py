"""Returns over holding periods of whole years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    last_day,
    lit,
    median,
)

from marketpanel.config import US_INFLATION
from marketpanel.operators.asof import join_as_of
from marketpanel.plans.analytics.returns import (
    aggregate_month_ends,
    value_at_month_offset,
)
from marketpanel.plans.ingest.rates import dollar_close, with_dollar_rate

HOLDING_YEARS = (1, 3, 5)
# Smaller differences are floating-point error and do not count as a loss or as beating inflation.
TOLERANCE = 1e-9


def holding_returns(
    closes: DataFrame,
    gbp_quotes: DataFrame,
    macro: DataFrame,
    years: Sequence[int] = HOLDING_YEARS,
) -> DataFrame:
    """Summarise annualised USD returns between month ends, per ticker and holding period."""
    month_end = last_day("month")
    monthly = with_dollar_rate(
        aggregate_month_ends(closes), gbp_quotes, month_end, "rate"
    )
    monthly = join_as_of(monthly, macro, [US_INFLATION.column], month_end)
    monthly = monthly.withColumn("close", dollar_close("rate"))

    exit_prices = create_map(
        *(x for n in years for x in (lit(n), value_at_month_offset("close", 12 * n)))
    )
    monthly = monthly.withColumn("sales", exit_prices)
    holdings = monthly.select("*", explode("sales").alias("years", "sold"))
    ret = F.pow(col("sold") / col("close"), 1 / col("years")) - 1
    return (
        holdings.where(ret.isNotNull())
        .groupBy("ticker", "years")
        .agg(
            count("*").alias("n_holdings"),
            F.min(ret).alias("worst_ret"),
            median(ret).alias("median_ret"),
            F.max(ret).alias("best_ret"),
            count_if(ret < -TOLERANCE).alias("n_losses"),
            count_if(ret - col(US_INFLATION.column) / 100 > TOLERANCE).alias(
                "n_beat_inflation"
            ),
        )
    )
