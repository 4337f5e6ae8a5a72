WITH priced AS (
  SELECT exchange, symbol, tradedate, adjclosepx AS px FROM bars
  WHERE freq = 'D' AND isfinite(adjclosepx) AND adjclosepx > 0),
moves AS (
  SELECT *, px / lag(px) OVER (PARTITION BY exchange, symbol ORDER BY tradedate) - 1 AS change,
         max(px) OVER (PARTITION BY exchange, symbol ORDER BY tradedate) AS peak
  FROM priced),
market AS (SELECT exchange, tradedate, avg(change) AS m FROM moves GROUP BY ALL),
paired AS (SELECT exchange, symbol, change, m FROM moves JOIN market USING (exchange, tradedate) WHERE change IS NOT NULL),
stats AS (
  SELECT exchange, symbol, count(*) AS n, stddev_samp(change) AS volatility, var_samp(m) AS v, covar_samp(change, m) AS c
  FROM paired GROUP BY ALL),
falls AS (SELECT exchange, symbol, max((peak - px) / peak) AS max_drawdown FROM moves GROUP BY ALL)
SELECT exchange, symbol, coalesce(n, 0) AS n_changes, volatility, CASE WHEN n > 1 AND v >= 1e-12 THEN c / v END AS beta, max_drawdown
FROM falls LEFT JOIN stats USING (exchange, symbol)
