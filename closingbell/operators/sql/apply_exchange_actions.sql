WITH acts AS (
  SELECT exchange, regexp_extract(route, '/(.*)$', 1) AS verb, issued_at, action_id
  FROM catalog_actions WHERE route LIKE 'exchange/%'),
summ AS (
  SELECT exchange, arg_max(verb, (issued_at, action_id)) AS last_verb,
         bool_or(verb = 'delete') AS any_delete
  FROM acts WHERE verb IN ('track', 'untrack', 'delete') GROUP BY exchange)
SELECT coalesce(e.exchange, s.exchange) AS exchange,
       CASE WHEN s.last_verb IS NULL OR (e.exchange IS NOT NULL AND NOT s.any_delete) THEN e.name END AS name,
       CASE WHEN s.last_verb IS NULL OR (e.exchange IS NOT NULL AND NOT s.any_delete) THEN e.mic END AS mic,
       CASE WHEN s.last_verb IS NULL OR (e.exchange IS NOT NULL AND NOT s.any_delete) THEN e.country END AS country,
       CASE WHEN s.last_verb IS NULL OR (e.exchange IS NOT NULL AND NOT s.any_delete) THEN e.currency END AS currency,
       CASE WHEN s.last_verb IS NULL THEN e.track WHEN s.last_verb = 'track' THEN 'Y' ELSE 'N' END AS track
FROM exchanges e FULL OUTER JOIN summ s ON e.exchange = s.exchange
WHERE coalesce(s.last_verb, '') <> 'delete'
