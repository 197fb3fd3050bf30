-- The features by which tickers are grouped into peers.
-- uses: asset_risk, daily_bars
SELECT ticker, ln(annual_volatility) AS log_volatility, max_drawdown,
       ln(1 + coalesce(avg(volume), 0)) AS log_volume
FROM asset_risk JOIN daily_bars USING (ticker)
WHERE n_returns >= 60 AND annual_volatility > 0
GROUP BY ALL
