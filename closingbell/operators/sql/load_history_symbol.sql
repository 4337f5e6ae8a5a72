WITH
scoped AS (SELECT * FROM responses WHERE feed IN ('history', 'splits') AND exchange = 'US' AND symbol = 'AAAAA'),
-- include: feeds
,
-- include: history
SELECT * FROM new_bars WHERE exchange = 'US' AND symbol = 'AAAAA'
