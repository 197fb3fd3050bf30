-- The equal-weighted portfolio month by month.
-- uses: universe_monthly, monthly_returns
WITH holdings AS (
    SELECT month, ticker, ret, 1 / count(*) OVER w AS opening,
           (1 + coalesce(ret, 0)) / sum(1 + coalesce(ret, 0)) OVER w AS closing
    FROM (SELECT ticker, (month + INTERVAL 1 MONTH)::DATE AS month FROM universe_monthly)
    LEFT JOIN monthly_returns USING (ticker, month)
    WINDOW w AS (PARTITION BY month)
), months AS (
    SELECT h.month, count(*) AS n_assets, count(*) - count(h.ret) AS n_unpriced,
           avg(coalesce(h.ret, 0)) AS ret,
           CASE WHEN h.month - INTERVAL 1 MONTH IN (SELECT month FROM holdings)
                THEN sum(greatest(h.opening - coalesce(b.closing, 0), 0)) END AS turnover
    FROM holdings h
    LEFT JOIN holdings b ON b.ticker = h.ticker AND b.month = h.month - INTERVAL 1 MONTH
    GROUP BY h.month
)
SELECT *, product(1 + ret) OVER (ORDER BY month) AS wealth FROM months
