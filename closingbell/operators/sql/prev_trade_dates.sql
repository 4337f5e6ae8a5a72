WITH asked AS (SELECT DISTINCT upper(exchange) AS exchange, request_date FROM responses WHERE feed = 'bulk')
SELECT a.exchange, a.request_date,
       (SELECT max(b.tradedate) FROM bars b
        WHERE b.exchange = a.exchange AND b.freq = 'D' AND b.tradedate < a.request_date) AS prev_date
FROM asked a
