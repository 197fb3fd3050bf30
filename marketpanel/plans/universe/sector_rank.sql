-- The passing rows, numbered by size within sector and listing.
-- uses: quality_screen
SELECT *, row_number() OVER (
           PARTITION BY sector, right(ticker, 2) IN ('.L', '.l')
           ORDER BY aum DESC NULLS LAST, ticker, date, adj_close NULLS LAST, volume NULLS LAST
       ) AS sector_rank
FROM quality_screen
