SELECT exchange, symbol, tradedate, freq, openpx, closepx, high, low, prevclose, tottrdqty, adjclosepx
FROM bars
WHERE exchange = 'US' AND freq = 'D'
  AND tradedate = (SELECT max(tradedate) FROM bars
                   WHERE exchange = 'US' AND freq = 'D' AND tradedate < DATE '2024-07-01')
