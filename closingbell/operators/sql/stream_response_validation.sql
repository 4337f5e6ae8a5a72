WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
SELECT response_id, request_id, feed, ok, reason, n_records FROM validated
