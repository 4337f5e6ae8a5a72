SELECT exchange, upper(symbol) AS symbol_upper, list_sort(list(DISTINCT symbol)) AS spellings,
       count(*) AS n_bars
FROM bars GROUP BY exchange, upper(symbol)
HAVING count(DISTINCT symbol) >= 2
