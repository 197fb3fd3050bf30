-- Each ticker's month-end signals.
-- uses: daily_bars, daily_returns, monthly_returns, macro_carried
WITH days AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month,
           stddev_samp(ret) * sqrt(252) AS volatility, avg(close * volume) AS traded_value
    FROM daily_bars LEFT JOIN daily_returns USING (ticker, date) GROUP BY ALL
), months AS (
    SELECT m.ticker, m.month, m.ret, near.close / far.close - 1 AS momentum,
           volatility, traded_value
    FROM monthly_returns m
    JOIN days d ON d.ticker = m.ticker AND d.month = m.month
    LEFT JOIN monthly_returns near
           ON near.ticker = m.ticker AND near.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN monthly_returns far
           ON far.ticker = m.ticker AND far.month = m.month - INTERVAL 12 MONTH
)
SELECT ticker, month, ret, momentum,
       CASE WHEN momentum IS NOT NULL
            THEN rank() OVER (PARTITION BY month ORDER BY momentum DESC NULLS LAST)
       END::INTEGER AS momentum_rank,
       volatility, traded_value, us_inflation_exp, uk_cpi
FROM months ASOF LEFT JOIN macro_carried ON last_day(month) >= date
