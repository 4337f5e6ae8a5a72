WITH codes AS (SELECT exchange FROM exchanges UNION SELECT exchange FROM tickers UNION SELECT exchange FROM bars),
elig AS (SELECT exchange, symbol FROM tickers WHERE type IN ('Common Stock', 'INDEX', 'Currency'))
SELECT c.exchange,
       EXISTS (SELECT 1 FROM exchanges e WHERE e.exchange = c.exchange) AS in_catalog,
       EXISTS (SELECT 1 FROM exchanges e WHERE e.exchange = c.exchange AND e.track = 'Y') AS tracked,
       (SELECT count(*) FROM elig t WHERE t.exchange = c.exchange) AS eligible_tickers,
       (SELECT count(*) FROM elig t WHERE t.exchange = c.exchange
          AND EXISTS (SELECT 1 FROM bars b WHERE b.exchange = t.exchange AND b.symbol = t.symbol)) AS covered_tickers,
       (SELECT count(*) FROM bars b WHERE b.exchange = c.exchange) AS bar_rows,
       (SELECT min(tradedate) FROM bars b WHERE b.exchange = c.exchange) AS first_date,
       (SELECT max(tradedate) FROM bars b WHERE b.exchange = c.exchange) AS last_date
FROM codes c
