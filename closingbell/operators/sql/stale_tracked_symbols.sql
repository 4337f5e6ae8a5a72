WITH cand AS (SELECT DISTINCT t.exchange, t.symbol FROM tickers t
              WHERE t.type IN ('Common Stock', 'INDEX', 'Currency')
                AND EXISTS (SELECT 1 FROM exchanges e WHERE e.exchange = t.exchange AND e.track = 'Y')),
x AS (SELECT c.exchange, c.symbol,
             (SELECT max(tradedate) FROM bars b WHERE b.freq = 'D' AND b.exchange = c.exchange
                AND b.symbol = c.symbol) AS last_date,
             (SELECT max(tradedate) FROM bars b WHERE b.freq = 'D' AND b.exchange = c.exchange) AS exchange_last_date
      FROM cand c)
SELECT exchange, symbol, last_date, exchange_last_date FROM x
WHERE last_date IS NULL OR last_date < exchange_last_date
