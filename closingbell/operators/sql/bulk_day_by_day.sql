WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
,
-- include: bulk
SELECT b.exchange, b.symbol, b.tradedate, b.freq, b.openpx, b.closepx, b.high, b.low, b.prevclose, b.tottrdqty,
       b.adjclosepx
FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM priced p WHERE p.exchange = b.exchange AND p.symbol = b.symbol
                  AND p.tradedate = b.tradedate AND p.freq = b.freq)
UNION ALL
SELECT exchange, symbol, tradedate, freq, openpx, closepx, high, low, prevclose, tottrdqty, adjclosepx FROM priced
