SELECT exchange, freq, CAST(year(tradedate) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT symbol) AS n_symbols
FROM bars GROUP BY exchange, freq, year(tradedate)
