WITH
scoped AS (SELECT * FROM responses),
-- include: feeds
,
-- include: history
SELECT * FROM new_bars
