SELECT exchange, type, count(*) AS n_tickers,
       count(*) FILTER (WHERE track = 'Y') AS n_tracked,
       coalesce(type IN ('Common Stock', 'INDEX', 'Currency'), false) AS eligible
FROM tickers GROUP BY exchange, type
