SELECT response_id, request_id, feed, exchange, symbol, country, freq, start_date, end_date, request_date,
       url, fetched_at, status, body, error
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM responses)
WHERE rn = 1
