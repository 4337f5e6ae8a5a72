WITH d AS (SELECT * FROM bars WHERE freq = 'D'),
days AS (SELECT DISTINCT exchange, tradedate FROM d),
spans AS (SELECT exchange, symbol, min(tradedate) AS first_date, max(tradedate) AS last_date,
                 count(*) AS n_bars FROM d GROUP BY exchange, symbol)
SELECT s.exchange, s.symbol, s.first_date, s.last_date, s.n_bars,
       (SELECT count(*) FROM days t
        WHERE t.exchange = s.exchange AND t.tradedate > s.first_date AND t.tradedate < s.last_date
          AND NOT EXISTS (SELECT 1 FROM d b WHERE b.exchange = s.exchange AND b.symbol = s.symbol
                                              AND b.tradedate = t.tradedate)) AS n_missing
FROM spans s
