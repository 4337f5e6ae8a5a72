WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
,
-- include: history
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM validated WHERE feed IN ('history', 'splits'))
  WHERE rn = 1)
SELECT request_id, feed, exchange, symbol, request_date, 'failed' AS reason FROM latest WHERE NOT ok
UNION ALL
SELECT l.request_id, l.feed, l.exchange, l.symbol, l.request_date, 'skipped' FROM latest l JOIN gate g USING (response_id)
WHERE l.ok AND l.feed = 'history' AND NOT g.gated
