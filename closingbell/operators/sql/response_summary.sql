WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
, dated AS (
  SELECT response_id, min(CAST(x.date AS DATE)) AS first_date, max(CAST(x.date AS DATE)) AS last_date
  FROM (SELECT response_id, unnest(recs) AS x FROM v_history WHERE reason IS NULL
        UNION ALL SELECT response_id, unnest(recs) FROM v_bulk WHERE reason IS NULL
        UNION ALL SELECT response_id, unnest(list_transform(recs, lambda s: {'date': s.date})) FROM v_splits WHERE reason IS NULL)
  GROUP BY response_id)
SELECT v.response_id, v.request_id, v.feed, CAST(v.n_records AS INTEGER) AS n_records, d.first_date, d.last_date
FROM validated v LEFT JOIN dated d USING (response_id)
WHERE v.ok
