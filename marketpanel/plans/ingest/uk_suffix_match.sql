-- Which of the feed's symbols have the London suffix.
SELECT DISTINCT ticker, right(ticker, 2) IN ('.L', '.l') AS is_uk FROM price_bars
