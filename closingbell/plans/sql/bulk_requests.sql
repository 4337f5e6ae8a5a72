WITH calls AS (SELECT * FROM load_calls WHERE route = 'bulk/range' AND exchange IS NOT NULL),
codes AS (
  SELECT c.call_id, upper(c.exchange) AS code, c.from_date, c.to_date, c.today FROM calls c
  WHERE upper(c.exchange) <> 'ALL'
  UNION
  SELECT c.call_id, x.code, c.from_date, c.to_date, c.today FROM calls c
  JOIN (SELECT DISTINCT upper(exchange) AS code FROM exchanges WHERE track = 'Y') x ON upper(c.exchange) = 'ALL'),
bounds AS (
  SELECT call_id, code, coalesce(from_date, DATE '2012-01-01') AS s,
         least(coalesce(to_date, DATE '2032-01-01'), today) AS u FROM codes)
SELECT DISTINCT call_id, code AS exchange, CAST(d AS DATE) AS request_date
FROM bounds, LATERAL (SELECT unnest(generate_series(s, greatest(s, u), INTERVAL 1 DAY)) AS d)
WHERE CAST(d AS DATE) = s OR isodow(CAST(d AS DATE)) <= 5
