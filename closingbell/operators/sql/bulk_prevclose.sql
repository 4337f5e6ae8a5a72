WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
,
-- include: bulk
SELECT exchange, symbol, tradedate, freq, openpx, closepx, high, low, prevclose, tottrdqty, adjclosepx FROM priced
