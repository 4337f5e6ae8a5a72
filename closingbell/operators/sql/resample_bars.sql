WITH days AS (
  SELECT *, 'W' AS f, date_trunc('week', tradedate) AS start FROM bars WHERE freq = 'D'
  UNION ALL
  SELECT *, 'M', date_trunc('month', tradedate) FROM bars WHERE freq = 'D'),
periods AS (
  SELECT exchange, symbol, max(tradedate) AS tradedate, f AS freq,
         first(openpx ORDER BY tradedate) FILTER (openpx IS NOT NULL) AS openpx,
         last(closepx ORDER BY tradedate) FILTER (closepx IS NOT NULL) AS closepx,
         max(high) AS high, min(low) AS low, sum(tottrdqty) AS tottrdqty,
         last(adjclosepx ORDER BY tradedate) FILTER (adjclosepx IS NOT NULL) AS adjclosepx
  FROM days GROUP BY exchange, symbol, f, start)
SELECT exchange, symbol, tradedate, freq, openpx, closepx, high, low,
       lag(closepx) OVER (PARTITION BY exchange, symbol, freq ORDER BY tradedate) AS prevclose, tottrdqty, adjclosepx
FROM periods
