WITH
-- include: ticker_actions
SELECT * FROM replayed
