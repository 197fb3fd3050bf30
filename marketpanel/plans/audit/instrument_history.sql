-- One repaired history per group of aliases, preferring the symbol that was quoted last.
-- uses: daily_bars, symbol_alias_groups, price_spikes
WITH members AS (
    SELECT ticker, first_value(ticker) OVER w AS instrument, row_number() OVER w AS place
    FROM symbol_alias_groups JOIN daily_bars USING (ticker)
    GROUP BY group_ticker, ticker
    WINDOW w AS (PARTITION BY group_ticker ORDER BY max(date) DESC, ticker)
), judged AS (
    SELECT ticker, date, b.close, volume,
           CASE WHEN ratio IS NULL THEN 'none'
                WHEN ratio BETWEEN 50 AND 200 THEN 'divided'
                WHEN ratio BETWEEN 0.005 AND 0.02 THEN 'multiplied'
           END AS repair
    FROM daily_bars b LEFT JOIN price_spikes USING (ticker, date) WHERE b.close IS NOT NULL
)
SELECT instrument, date, ticker AS source_ticker,
       CASE repair WHEN 'divided' THEN close / 100 WHEN 'multiplied' THEN close * 100 ELSE close END
           AS close,
       volume, repair
FROM judged JOIN members USING (ticker) WHERE repair IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, date ORDER BY place) = 1
