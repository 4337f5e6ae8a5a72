SELECT exchange, tradedate, count(*) AS n_symbols, count(*) FILTER (WHERE closepx IS NULL) AS n_null_close
FROM bars WHERE freq = 'D' GROUP BY exchange, tradedate
