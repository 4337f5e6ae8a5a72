gate AS (
  SELECT h.response_id,
         coalesce((SELECT s.reason IS NULL FROM v_splits s
                   WHERE s.exchange = h.exchange AND s.symbol = h.symbol AND s.request_date = h.request_date
                     AND s.fetched_at <= h.fetched_at
                   ORDER BY s.fetched_at DESC, s.response_id DESC LIMIT 1), false) AS gated
  FROM v_history h),
hist_inc AS (
  SELECT upper(exchange) AS exchange, upper(symbol) AS symbol, CAST(r.date AS DATE) AS tradedate, upper(freq) AS freq,
         arg_max({'o': CAST(trim(r.open) AS DOUBLE), 'c': CAST(trim(r.close) AS DOUBLE),
                  'h': CAST(trim(r.high) AS DOUBLE), 'l': CAST(trim(r.low) AS DOUBLE),
                  'p': CAST(trim(prev_close) AS DOUBLE), 'v': CAST(trim(r.volume) AS DOUBLE),
                  'a': CAST(trim(r.adjusted_close) AS DOUBLE)}, (fetched_at, response_id, pos)) AS w
  FROM history_recs
  WHERE response_id IN (SELECT response_id FROM gate WHERE gated)
  GROUP BY ALL),
new_bars AS (
  SELECT b.exchange, b.symbol, b.tradedate, b.freq, b.openpx, b.closepx, b.high, b.low, b.prevclose, b.tottrdqty,
         b.adjclosepx
  FROM bars b
  WHERE NOT EXISTS (SELECT 1 FROM hist_inc i WHERE i.exchange IS NOT DISTINCT FROM b.exchange
                    AND i.symbol IS NOT DISTINCT FROM b.symbol AND i.tradedate = b.tradedate
                    AND i.freq IS NOT DISTINCT FROM b.freq)
  UNION ALL
  SELECT exchange, symbol, tradedate, freq, w.o, w.c, w.h, w.l, w.p, w.v, w.a FROM hist_inc)
