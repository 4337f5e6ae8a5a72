landed AS (
  SELECT DISTINCT ON (response_id) * FROM scoped ORDER BY response_id
),
shaped AS (
  SELECT *, CASE WHEN body IS NULL THEN false WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
         AS is_array
  FROM landed
),
v_exchanges AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'status'
      WHEN NOT is_array THEN 'not_array'
      WHEN len(list_filter(recs, lambda x: x."Code" IS NULL)) > 0 THEN 'null_key' END AS reason
  FROM (SELECT *, CASE WHEN is_array THEN from_json(body,
          '[{"Code":"VARCHAR","Name":"VARCHAR","OperatingMIC":"VARCHAR","Country":"VARCHAR","Currency":"VARCHAR"}]')
        END AS recs FROM shaped WHERE feed = 'exchanges')
),
v_tickers AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'status'
      WHEN NOT is_array THEN 'not_array'
      WHEN len(list_filter(recs, lambda x: x."Code" IS NULL OR x."Exchange" IS NULL)) > 0 THEN 'null_key' END AS reason
  FROM (SELECT *, CASE WHEN is_array THEN from_json(body,
          '[{"Code":"VARCHAR","Name":"VARCHAR","Country":"VARCHAR","Exchange":"VARCHAR","Currency":"VARCHAR","Type":"VARCHAR"}]')
        END AS recs FROM shaped WHERE feed = 'tickers')
),
v_splits AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'status'
      WHEN NOT is_array THEN 'not_array'
      WHEN len(list_filter(recs, lambda x: x.date IS NULL)) > 0 THEN 'null_key'
      WHEN len(list_filter(recs, lambda x: NOT regexp_matches(x.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                   OR try_strptime(x.date, '%Y-%m-%d') IS NULL)) > 0 THEN 'bad_date' END AS reason
  FROM (SELECT *, CASE WHEN is_array THEN from_json(body, '[{"date":"VARCHAR","split":"VARCHAR"}]') END AS recs
        FROM shaped WHERE feed = 'splits')
),
v_history AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'status'
      WHEN NOT is_array THEN 'not_array'
      WHEN len(list_filter(recs, lambda x: x.date IS NULL)) > 0 THEN 'null_key'
      WHEN len(list_filter(recs, lambda x: NOT regexp_matches(x.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                   OR try_strptime(x.date, '%Y-%m-%d') IS NULL)) > 0 THEN 'bad_date'
      WHEN len(list_filter(recs, lambda x: list_bool_or([v IS NOT NULL AND NOT regexp_matches(v,
              '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
              FOR v IN [x.open, x.high, x.low, x.close, x.adjusted_close, x.volume]]))) > 0 THEN 'bad_number'
    END AS reason
  FROM (SELECT *, CASE WHEN is_array THEN from_json(body,
          '[{"date":"VARCHAR","open":"VARCHAR","high":"VARCHAR","low":"VARCHAR","close":"VARCHAR","adjusted_close":"VARCHAR","volume":"VARCHAR"}]')
        END AS recs FROM shaped WHERE feed = 'history')
),
v_bulk AS (
  SELECT *, CASE
      WHEN status IS NULL OR status <> 200 THEN 'status'
      WHEN NOT is_array THEN 'not_array'
      WHEN len(list_filter(recs, lambda x: x.code IS NULL OR x.date IS NULL)) > 0 THEN 'null_key'
      WHEN len(list_filter(recs, lambda x: NOT regexp_matches(x.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                   OR try_strptime(x.date, '%Y-%m-%d') IS NULL)) > 0 THEN 'bad_date'
      WHEN len(list_filter(recs, lambda x: list_bool_or([v IS NOT NULL AND NOT regexp_matches(v,
              '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
              FOR v IN [x.open, x.high, x.low, x.close, x.adjusted_close, x.volume]]))) > 0 THEN 'bad_number'
    END AS reason
  FROM (SELECT *, CASE WHEN is_array THEN from_json(body,
          '[{"code":"VARCHAR","date":"VARCHAR","open":"VARCHAR","high":"VARCHAR","low":"VARCHAR","close":"VARCHAR","adjusted_close":"VARCHAR","volume":"VARCHAR"}]')
        END AS recs FROM shaped WHERE feed = 'bulk')
),
validated AS (
  SELECT response_id, request_id, feed, exchange, symbol, request_date, url, fetched_at, reason,
         reason IS NULL AS ok, CASE WHEN reason IS NULL THEN len(recs) END AS n_records
  FROM (SELECT response_id, request_id, feed, exchange, symbol, request_date, url, fetched_at, reason, recs FROM v_exchanges
        UNION ALL SELECT response_id, request_id, feed, exchange, symbol, request_date, url, fetched_at, reason, recs FROM v_tickers
        UNION ALL SELECT response_id, request_id, feed, exchange, symbol, request_date, url, fetched_at, reason, recs FROM v_splits
        UNION ALL SELECT response_id, request_id, feed, exchange, symbol, request_date, url, fetched_at, reason, recs FROM v_history
        UNION ALL SELECT response_id, request_id, feed, exchange, symbol, request_date, url, fetched_at, reason, recs FROM v_bulk)
),
history_recs AS (
  SELECT h.*, i AS pos, h.recs[i + 1] AS r, CASE WHEN i > 0 THEN h.recs[i].close END AS prev_close
  FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_history WHERE reason IS NULL) h
),
bulk_recs AS (
  SELECT b.*, i AS pos, b.recs[i + 1] AS r
  FROM (SELECT *, unnest(range(len(recs))) AS i FROM v_bulk WHERE reason IS NULL) b
),
num AS (SELECT 1)
