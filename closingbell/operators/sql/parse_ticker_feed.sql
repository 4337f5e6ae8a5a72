WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT response_id, CAST(i AS INTEGER) AS pos, exchange AS requested_exchange, recs[i + 1]."Exchange" AS exchange,
       recs[i + 1]."Code" AS symbol, recs[i + 1]."Name" AS name, recs[i + 1]."Country" AS country,
       recs[i + 1]."Currency" AS currency, recs[i + 1]."Type" AS type
FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_tickers WHERE reason IS NULL)
