SELECT exchange, count(*) AS ticker_cnt FROM tickers
WHERE type IN ('Common Stock', 'INDEX', 'Currency')
GROUP BY exchange ORDER BY exchange
