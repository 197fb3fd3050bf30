-- Each ticker's return, volatility, drawdown and tail.
-- uses: daily_bars, daily_returns
WITH falls AS (
    SELECT ticker, 1 - close / max(close) OVER (PARTITION BY ticker ORDER BY date) AS fall
    FROM daily_bars
), moments AS (
    SELECT ticker, count(*) AS n_returns, 252 * avg(ret) AS annual_return,
           sqrt(252) * stddev_samp(ret) AS annual_volatility,
           list(ret ORDER BY ret)[:(count(*) + 19) // 20] AS tail
    FROM daily_returns GROUP BY ticker HAVING count(*) >= 2
)
SELECT ticker, n_returns, annual_return, annual_volatility, max_drawdown,
       tail[-1] AS tail_return, list_avg(tail) AS tail_mean
FROM moments JOIN (SELECT ticker, max(fall) AS max_drawdown FROM falls GROUP BY ALL) USING (ticker)
