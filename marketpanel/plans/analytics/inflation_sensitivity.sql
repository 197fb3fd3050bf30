-- Regressions of monthly returns on both macro moves, from their correlations.
-- uses: monthly_returns, macro_carried
WITH moves AS (
    SELECT ticker, ret, e.us_inflation_exp - s.us_inflation_exp AS us,
           e.uk_cpi / nullif(s.uk_cpi, 0) - 1 AS uk
    FROM monthly_returns
    ASOF JOIN macro_carried e ON last_day(month) >= e.date
    ASOF JOIN macro_carried s ON month > s.date
), fits AS (
    SELECT ticker, count(*) AS n_months,
           CASE WHEN min(us) < max(us) AND min(uk) < max(uk) AND 1 - corr(us, uk) ** 2 > 1e-12
                THEN 1 - corr(us, uk) ** 2 END AS apart,
           (regr_slope(ret, us) - regr_slope(ret, uk) * regr_slope(uk, us)) / apart AS beta_us,
           (regr_slope(ret, uk) - regr_slope(ret, us) * regr_slope(us, uk)) / apart AS beta_uk,
           avg(ret) - beta_us * avg(us) - beta_uk * avg(uk) AS intercept
    FROM moves WHERE ret + us + uk IS NOT NULL
    GROUP BY ticker HAVING count(*) >= 24
)
SELECT ticker, n_months, intercept, beta_us, beta_uk,
       CASE WHEN min(ret) < max(ret)
            THEN 1 - var_pop(ret - beta_us * us - beta_uk * uk) / var_pop(ret) END AS r_squared
FROM fits JOIN moves USING (ticker) WHERE ret + us + uk IS NOT NULL
GROUP BY ALL
