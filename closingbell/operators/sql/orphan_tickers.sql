SELECT t.exchange, t.symbol, t.name, t.country, t.currency, t.type, t.track FROM tickers t
WHERE NOT EXISTS (SELECT 1 FROM exchanges e WHERE e.exchange = t.exchange)
