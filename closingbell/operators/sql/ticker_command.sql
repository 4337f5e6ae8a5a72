SELECT 'US' AS exchange, 'AAAAA' AS symbol, max(name) AS name, max(country) AS country, max(currency) AS currency,
       max(type) AS type, 'Y' AS track
FROM tickers WHERE exchange = 'US' AND symbol = 'AAAAA'
