WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT response_id, CAST(i AS INTEGER) AS pos, recs[i + 1]."Code" AS exchange, recs[i + 1]."Name" AS name,
       recs[i + 1]."OperatingMIC" AS mic, recs[i + 1]."Country" AS country, recs[i + 1]."Currency" AS currency
FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_exchanges WHERE reason IS NULL)
