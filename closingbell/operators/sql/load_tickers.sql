WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, rec AS (
  SELECT x."Exchange" AS exchange, x."Code" AS symbol, x."Name" AS name, x."Country" AS country,
         x."Currency" AS currency, x."Type" AS type, fetched_at, response_id, i AS pos
  FROM (SELECT *, recs[i + 1] AS x FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_tickers WHERE reason IS NULL))),
win AS (
  SELECT exchange, symbol, arg_max({'name': name, 'country': country, 'currency': currency, 'type': type},
                                   (fetched_at, response_id, pos)) AS w
  FROM rec GROUP BY exchange, symbol)
SELECT t.exchange, t.symbol, t.name, t.country, t.currency, t.type, t.track FROM tickers t
WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.exchange = t.exchange AND win.symbol = t.symbol)
UNION ALL
SELECT exchange, symbol, w.name, w.country, w.currency, w.type, 'N' FROM win
