WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT response_id, CAST(pos AS INTEGER) AS pos, CAST(r.date AS DATE) AS tradedate,
       CASE WHEN regexp_matches(r.close, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN CAST(trim(r.close) AS DOUBLE) END AS closepx,
       CASE WHEN regexp_matches(prev_close, '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN CAST(trim(prev_close) AS DOUBLE) END AS prevclose
FROM history_recs
