WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT response_id, CAST(i AS INTEGER) AS pos, upper(exchange) AS exchange, upper(symbol) AS symbol,
       CAST(recs[i + 1].date AS DATE) AS tradedate, recs[i + 1].split AS ratio
FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_splits WHERE reason IS NULL)
