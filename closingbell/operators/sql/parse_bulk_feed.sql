WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT response_id, request_id, request_date, CAST(pos AS INTEGER) AS pos, upper(exchange) AS exchange,
       r.code AS symbol, CAST(r.date AS DATE) AS tradedate, 'D' AS freq,
       CAST(trim(r.open) AS DOUBLE) AS openpx, CAST(trim(r.close) AS DOUBLE) AS closepx,
       CAST(trim(r.high) AS DOUBLE) AS high, CAST(trim(r.low) AS DOUBLE) AS low,
       CAST(trim(r.volume) AS DOUBLE) AS tottrdqty, CAST(trim(r.adjusted_close) AS DOUBLE) AS adjclosepx
FROM bulk_recs
