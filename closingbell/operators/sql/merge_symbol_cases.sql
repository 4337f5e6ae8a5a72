WITH series AS (
  SELECT *, upper(symbol) AS u, count(*) OVER (PARTITION BY exchange, freq, upper(symbol)) AS n_all,
         count(*) OVER (PARTITION BY exchange, freq, symbol) AS n_own
  FROM bars),
kept AS (
  SELECT * FROM series
  QUALIFY row_number() OVER (PARTITION BY exchange, freq, u, tradedate ORDER BY symbol <> u, symbol) = 1)
SELECT exchange, u AS symbol, tradedate, freq, openpx, closepx, high, low,
       CASE WHEN n_all = n_own THEN prevclose ELSE
         (SELECT arg_max(struct_pack(c := p.closepx), p.tradedate).c FROM kept p
          WHERE p.exchange = k.exchange AND p.freq = k.freq AND p.u = k.u AND p.tradedate < k.tradedate) END AS prevclose,
       tottrdqty, adjclosepx
FROM kept k
