-- Symbols chained together by twenty identical bars.
-- uses: daily_bars
WITH RECURSIVE links AS (
    SELECT a.ticker AS one, b.ticker AS other
    FROM daily_bars a JOIN daily_bars b USING (date, close, volume)
    WHERE a.volume > 0 AND a.ticker <> b.ticker
    GROUP BY ALL HAVING count(*) >= 20
), reach AS (
    SELECT DISTINCT ticker, ticker AS reached FROM daily_bars
    UNION
    SELECT ticker, other FROM reach JOIN links ON one = reached
), members AS (
    SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
), days AS (
    SELECT group_ticker, count(DISTINCT date) AS group_days
    FROM members JOIN daily_bars USING (ticker) GROUP BY group_ticker
)
SELECT members.*, group_days FROM members JOIN days USING (group_ticker)
