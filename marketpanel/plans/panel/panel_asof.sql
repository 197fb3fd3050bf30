-- One bar per exchange day, with the latest macro values up to that day.
-- uses: daily_bars, profile_fields, macro_carried
SELECT b.date, b.ticker, sector, close AS adj_close, volume, div_yield, aum,
       us_inflation_exp, uk_cpi
FROM daily_bars b
JOIN profile_fields f ON f.ticker = b.ticker
ASOF LEFT JOIN macro_carried m ON b.date >= m.date
WHERE b.date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
  AND b.ticker IN (SELECT ticker FROM ticker_list)
