WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT request_id, feed, exchange, symbol, request_date, url, fetched_at AS failed_at, reason
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM validated)
WHERE rn = 1 AND NOT ok
