WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, v AS (
  SELECT upper(exchange) AS exchange, request_date, r.code AS symbol, CAST(r.date AS DATE) AS tradedate,
         response_id, fetched_at, pos, CAST(trim(r.close) AS DOUBLE) AS closepx
  FROM bulk_recs)
SELECT exchange, symbol, tradedate, request_date, count(DISTINCT response_id) AS n_versions,
       arg_min(closepx, (fetched_at, response_id, pos)) AS first_close,
       arg_max(closepx, (fetched_at, response_id, pos)) AS last_close
FROM v GROUP BY exchange, request_date, symbol, tradedate
HAVING count(DISTINCT response_id) >= 2
   AND count(DISTINCT closepx) + max(CASE WHEN closepx IS NULL THEN 1 ELSE 0 END) > 1
