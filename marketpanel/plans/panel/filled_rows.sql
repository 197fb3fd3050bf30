-- The price rows of all tickers with a profile, listed or not, after both fills.
-- uses: price_projection, fill_sources, profile_fields
SELECT p.date, p.ticker, sector, adj_close, volume, div_yield, aum, us.us_inflation_exp, uk.uk_cpi
FROM price_projection p
JOIN profile_fields f ON f.ticker = p.ticker
JOIN fill_sources s ON s.ticker = p.ticker AND s.date = p.date
LEFT JOIN macro_table us ON us.date = coalesce(us_before, us_after)
LEFT JOIN macro_table uk ON uk.date = coalesce(uk_before, uk_after)
