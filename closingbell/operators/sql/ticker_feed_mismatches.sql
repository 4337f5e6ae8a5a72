WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, t AS (SELECT response_id, exchange AS requested_exchange, unnest(recs)."Exchange" AS exchange
        FROM v_tickers WHERE reason IS NULL)
SELECT requested_exchange, exchange, count(*) AS n_records, count(DISTINCT response_id) AS n_responses
FROM t WHERE requested_exchange IS DISTINCT FROM exchange
GROUP BY requested_exchange, exchange
