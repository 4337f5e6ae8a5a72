WITH calls AS (SELECT * FROM load_calls WHERE route = 'history/exchange' AND exchange IS NOT NULL),
codes AS (
  SELECT c.call_id, upper(c.exchange) AS code, c.freq, c.from_date, c.to_date FROM calls c
  WHERE upper(c.exchange) <> 'ALL'
  UNION
  SELECT c.call_id, x.code, c.freq, c.from_date, c.to_date FROM calls c
  JOIN (SELECT DISTINCT upper(exchange) AS code FROM exchanges WHERE track = 'Y') x ON upper(c.exchange) = 'ALL')
SELECT DISTINCT k.call_id, k.code AS exchange, t.symbol,
       CASE WHEN t.country = 'USA' THEN 'US' ELSE k.code END AS vendor_exchange,
       coalesce(k.freq, 'd') AS freq,
       coalesce(k.from_date, DATE '2012-01-01') AS start_date,
       coalesce(k.to_date, DATE '2032-05-01') AS end_date,
       'eod/' || t.symbol || '.' || CASE WHEN t.country = 'USA' THEN 'US' ELSE k.code END AS path
FROM codes k JOIN tickers t ON t.exchange = k.code
WHERE t.type IN ('Common Stock', 'INDEX', 'Currency')
