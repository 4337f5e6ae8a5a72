WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, rec AS (
  SELECT x."Code" AS exchange, x."Name" AS name, x."OperatingMIC" AS mic, x."Country" AS country,
         x."Currency" AS currency, fetched_at, response_id, i AS pos
  FROM (SELECT *, recs[i + 1] AS x FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_exchanges WHERE reason IS NULL))),
win AS (
  SELECT exchange, arg_max({'name': name, 'mic': mic, 'country': country, 'currency': currency},
                           (fetched_at, response_id, pos)) AS w
  FROM rec GROUP BY exchange)
SELECT e.exchange, e.name, e.mic, e.country, e.currency, e.track FROM exchanges e
WHERE NOT EXISTS (SELECT 1 FROM win WHERE win.exchange = e.exchange)
UNION ALL
SELECT exchange, w.name, w.mic, w.country, w.currency, 'N' FROM win
