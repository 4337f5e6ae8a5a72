SELECT exchange, count(DISTINCT symbol) AS sym_cnt, count(*) AS data_cnt FROM bars GROUP BY exchange
