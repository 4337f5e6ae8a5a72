selected AS (
  SELECT response_id FROM v_bulk
  WHERE request_date BETWEEN DATE '2012-01-01' AND DATE '2032-01-01'
    AND upper(exchange) IN (SELECT DISTINCT upper(exchange) FROM exchanges WHERE track = 'Y')),
versions AS (
  SELECT upper(exchange) AS exchange, r.code AS symbol, CAST(r.date AS DATE) AS tradedate, request_date,
         fetched_at, response_id, pos,
         CAST(trim(r.open) AS DOUBLE) AS openpx, CAST(trim(r.close) AS DOUBLE) AS closepx,
         CAST(trim(r.high) AS DOUBLE) AS high, CAST(trim(r.low) AS DOUBLE) AS low,
         CAST(trim(r.volume) AS DOUBLE) AS tottrdqty, CAST(trim(r.adjusted_close) AS DOUBLE) AS adjclosepx
  FROM bulk_recs WHERE response_id IN (SELECT response_id FROM selected)),
winners AS (
  SELECT exchange, symbol, tradedate,
         arg_max({'rd': request_date, 'o': openpx, 'c': closepx, 'h': high, 'l': low, 'v': tottrdqty, 'a': adjclosepx},
                 (request_date, fetched_at, response_id, pos)) AS w
  FROM versions GROUP BY exchange, symbol, tradedate),
with_p AS (
  SELECT w.*, greatest(
           coalesce(sp, ip), coalesce(ip, sp)) AS p
  FROM (SELECT w.*,
               (SELECT max(b.tradedate) FROM bars b WHERE b.exchange = w.exchange AND b.freq = 'D'
                  AND b.tradedate < w.w.rd) AS sp,
               (SELECT max(v.tradedate) FROM versions v WHERE v.exchange = w.exchange AND v.request_date < w.w.rd
                  AND v.tradedate < w.w.rd) AS ip
        FROM winners w) w),
priced AS (
  SELECT exchange, symbol, tradedate, 'D' AS freq, w.o AS openpx, w.c AS closepx, w.h AS high, w.l AS low,
         CASE WHEN EXISTS (SELECT 1 FROM versions v WHERE v.exchange = k.exchange AND v.symbol = k.symbol
                             AND v.tradedate = k.p AND v.request_date < k.w.rd)
              THEN (SELECT arg_max({'c': v.closepx}, (v.request_date, v.fetched_at, v.response_id, v.pos)).c
                    FROM versions v WHERE v.exchange = k.exchange AND v.symbol = k.symbol
                      AND v.tradedate = k.p AND v.request_date < k.w.rd)
              ELSE (SELECT max(b.closepx) FROM bars b WHERE b.exchange = k.exchange AND b.symbol = k.symbol
                      AND b.tradedate = k.p AND b.freq = 'D') END AS prevclose,
         w.v AS tottrdqty, w.a AS adjclosepx
  FROM with_p k)
