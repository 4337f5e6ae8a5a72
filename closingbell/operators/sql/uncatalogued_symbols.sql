SELECT b.exchange, b.symbol, count(*) AS n_bars, min(b.tradedate) AS first_date, max(b.tradedate) AS last_date
FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM tickers t WHERE t.exchange = b.exchange AND t.symbol = b.symbol)
GROUP BY b.exchange, b.symbol
