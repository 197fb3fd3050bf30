-- Each month's candidates, with their history and profile as they stood at its end.
-- uses: daily_bars, profile_snapshots, winning_overrides
WITH months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month,
           sum(count(*)) OVER w AS n_days,
           sum(sum(volume)) OVER w / nullif(sum(count(volume)) OVER w, 0) AS avg_volume
    FROM daily_bars WHERE date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
    GROUP BY ticker, month
    WINDOW w AS (PARTITION BY ticker ORDER BY month)
), described AS (
    SELECT m.*, coalesce(override, p.sector) AS sector, aum,
           right(m.ticker, 2) IN ('.L', '.l') AS is_uk
    FROM months m
    ASOF JOIN profile_snapshots p
           ON p.ticker = m.ticker AND timezone('UTC', month + INTERVAL 1 MONTH) > p.fetched_at
    LEFT JOIN winning_overrides o ON o.ticker = m.ticker
)
SELECT *, if(sector = 'ETF', 'ETF', if(is_uk, 'UK', 'US')) AS market FROM described
