-- Yearly dollar returns over all holdings of one, three and five years.
-- uses: dollar_closes, monthly_signals
WITH holdings AS (
    SELECT bought.ticker, (year(sold.month) - year(bought.month))::INTEGER AS years,
           pow(sold.close_usd / bought.close_usd, 1 / years) - 1 AS earned,
           us_inflation_exp / 100 AS inflation
    FROM dollar_closes bought
    JOIN monthly_signals USING (ticker, month)
    JOIN dollar_closes sold
      ON sold.ticker = bought.ticker AND month(sold.month) = month(bought.month)
    WHERE years IN (1, 3, 5)
)
SELECT ticker, years, count(*) AS n_holdings,
       min(earned) AS worst_ret, median(earned) AS median_ret, max(earned) AS best_ret,
       count(*) FILTER (earned < -1e-9) AS n_losses,
       count(*) FILTER (earned - inflation > 1e-9) AS n_beat_inflation
FROM holdings GROUP BY ticker, years
