WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, rec AS (
  SELECT upper(exchange) AS exchange, upper(symbol) AS symbol, CAST(x.date AS DATE) AS tradedate, x.split AS ratio,
         fetched_at, response_id, i AS pos
  FROM (SELECT *, recs[i + 1] AS x FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_splits WHERE reason IS NULL))),
win AS (
  SELECT exchange, symbol, tradedate, arg_max({'ratio': ratio}, (fetched_at, response_id, pos)).ratio AS ratio
  FROM rec GROUP BY exchange, symbol, tradedate)
SELECT s.exchange, s.symbol, s.tradedate, s.ratio FROM splits s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.exchange IS NOT DISTINCT FROM s.exchange
                  AND w.symbol IS NOT DISTINCT FROM s.symbol AND w.tradedate = s.tradedate)
UNION ALL
SELECT exchange, symbol, tradedate, ratio FROM win
