-- Covariance between the selected assets over their shared dates.
-- uses: daily_returns, universe_assets
WITH chosen AS (
    SELECT * FROM daily_returns SEMI JOIN universe_assets USING (ticker)
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       covar_samp(a.ret, b.ret) AS covariance,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END
           AS correlation
FROM chosen a JOIN chosen b ON a.date = b.date AND a.ticker <= b.ticker
GROUP BY ALL HAVING count(*) >= 2
