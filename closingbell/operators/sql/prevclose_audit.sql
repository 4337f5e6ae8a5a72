SELECT exchange, symbol, tradedate, prevclose, expected_prevclose FROM (
  SELECT exchange, symbol, tradedate, prevclose,
         lag(closepx) OVER (PARTITION BY exchange, symbol ORDER BY tradedate) AS expected_prevclose
  FROM bars WHERE freq = 'D')
WHERE prevclose IS DISTINCT FROM expected_prevclose
