SELECT exchange, symbol, tradedate, freq, openpx, closepx, high, low, prevclose, tottrdqty, adjclosepx
FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol ORDER BY tradedate DESC) AS rn
      FROM bars WHERE freq = 'D')
WHERE rn = 1
