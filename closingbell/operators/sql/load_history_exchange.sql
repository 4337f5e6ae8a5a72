WITH
scoped AS (
  SELECT r.* FROM responses r
  WHERE r.feed IN ('history', 'splits')
    AND EXISTS (SELECT 1 FROM tickers t
                WHERE t.type IN ('Common Stock', 'INDEX', 'Currency')
                  AND t.exchange IN (SELECT upper(exchange) FROM exchanges WHERE track = 'Y')
                  AND r.exchange = t.exchange AND r.symbol = upper(t.symbol))),
-- include: feeds
,
-- include: history
SELECT * FROM new_bars
