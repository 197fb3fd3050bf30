-- Yearly regressions on the benchmark fund.
-- uses: daily_returns
SELECT r.ticker, year(date)::INTEGER AS year, count(*) AS n_pairs,
       CASE WHEN min(b.ret) < max(b.ret) THEN regr_slope(r.ret, b.ret) END AS beta,
       CASE WHEN min(b.ret) < max(b.ret) THEN regr_intercept(r.ret, b.ret) END AS alpha,
       CASE WHEN min(b.ret) < max(b.ret) AND min(r.ret) < max(r.ret) THEN corr(r.ret, b.ret) END
           AS correlation
FROM daily_returns r JOIN daily_returns b USING (date, prev_date)
WHERE b.ticker = 'BENCHX' AND r.ticker <> 'BENCHX'
GROUP BY 1, 2 HAVING count(*) >= 60
