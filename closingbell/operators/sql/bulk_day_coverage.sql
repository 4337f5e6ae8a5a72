WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, b AS (SELECT *, upper(exchange) AS ex FROM validated WHERE feed = 'bulk')
SELECT ex AS exchange, request_date, n_responses, ok AS loaded, CAST(n_records AS INTEGER) AS n_records,
       fetched_at AS last_fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ex, request_date ORDER BY fetched_at DESC, response_id DESC) AS rn,
             count(*) OVER (PARTITION BY ex, request_date) AS n_responses
      FROM b)
WHERE rn = 1
