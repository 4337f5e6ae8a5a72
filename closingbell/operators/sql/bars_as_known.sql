WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, delivered AS (
  SELECT upper(exchange) AS exchange, upper(symbol) AS symbol, upper(freq) AS freq, response_id, fetched_at, pos, r.date AS day,
         r.open AS o, r.close AS c, r.high AS h, r.low AS l, r.volume AS v, r.adjusted_close AS a FROM history_recs
  UNION ALL
  SELECT upper(exchange), r.code, 'D', response_id, fetched_at, pos, r.date, r.open, r.close, r.high, r.low, r.volume, r.adjusted_close
  FROM bulk_recs),
version AS (
  SELECT exchange, symbol, CAST(day AS DATE) AS tradedate, freq, fetched_at AS known_from,
         {'o': CAST(trim(o) AS DOUBLE), 'c': CAST(trim(c) AS DOUBLE), 'h': CAST(trim(h) AS DOUBLE),
          'l': CAST(trim(l) AS DOUBLE), 'v': CAST(trim(v) AS DOUBLE), 'a': CAST(trim(a) AS DOUBLE)} AS px
  FROM delivered WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND freq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY exchange, symbol, day, freq, fetched_at ORDER BY response_id DESC, pos DESC) = 1
  UNION ALL
  SELECT exchange, symbol, tradedate, freq, NULL,
         {'o': openpx, 'c': closepx, 'h': high, 'l': low, 'v': tottrdqty, 'a': adjclosepx} FROM bars),
changed AS (
  SELECT * FROM version
  WINDOW line AS (PARTITION BY exchange, symbol, tradedate, freq ORDER BY known_from NULLS FIRST)
  QUALIFY row_number() OVER line = 1 OR px IS DISTINCT FROM lag(px) OVER line)
SELECT exchange, symbol, tradedate, freq, known_from,
       lead(known_from) OVER (PARTITION BY exchange, symbol, tradedate, freq ORDER BY known_from NULLS FIRST) AS known_to,
       px.o, px.c, px.h, px.l, px.v, px.a
FROM changed
