replayed AS (
  WITH acts AS (
    SELECT exchange, symbol, regexp_extract(route, '/(.*)$', 1) AS verb, issued_at, action_id
    FROM catalog_actions WHERE route LIKE 'ticker/%' AND symbol IS NOT NULL),
  summ AS (
    SELECT exchange, symbol, arg_max(verb, (issued_at, action_id)) AS last_verb,
           bool_or(verb = 'delete') AS any_delete
    FROM acts WHERE verb IN ('track', 'untrack', 'delete') GROUP BY exchange, symbol)
  SELECT coalesce(t.exchange, s.exchange) AS exchange, coalesce(t.symbol, s.symbol) AS symbol,
         CASE WHEN s.last_verb IS NULL OR (t.exchange IS NOT NULL AND NOT s.any_delete) THEN t.name END AS name,
         CASE WHEN s.last_verb IS NULL OR (t.exchange IS NOT NULL AND NOT s.any_delete) THEN t.country END AS country,
         CASE WHEN s.last_verb IS NULL OR (t.exchange IS NOT NULL AND NOT s.any_delete) THEN t.currency END AS currency,
         CASE WHEN s.last_verb IS NULL OR (t.exchange IS NOT NULL AND NOT s.any_delete) THEN t.type END AS type,
         CASE WHEN s.last_verb IS NULL THEN t.track WHEN s.last_verb = 'track' THEN 'Y' ELSE 'N' END AS track
  FROM tickers t FULL OUTER JOIN summ s ON t.exchange = s.exchange AND t.symbol = s.symbol
  WHERE coalesce(s.last_verb, '') <> 'delete'
)