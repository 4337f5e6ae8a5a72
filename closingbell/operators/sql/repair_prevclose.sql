SELECT exchange, symbol, tradedate, freq, openpx, closepx, high, low,
       (SELECT arg_max(struct_pack(c := p.closepx), p.tradedate).c FROM bars p
        WHERE p.exchange = b.exchange AND p.symbol = b.symbol AND p.freq = b.freq AND p.tradedate < b.tradedate) AS prevclose,
       tottrdqty, adjclosepx
FROM bars b
