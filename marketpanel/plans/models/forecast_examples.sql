-- The months that the return model learns from or forecasts, with next month's return.
-- uses: monthly_signals
SELECT s.ticker, s.month, n.ret AS actual
FROM monthly_signals s
LEFT JOIN monthly_signals n ON n.ticker = s.ticker AND n.month = s.month + INTERVAL 1 MONTH
WHERE s.ret IS NOT NULL AND s.momentum IS NOT NULL AND s.volatility IS NOT NULL
