SELECT 'US' AS exchange, max(name) AS name, max(mic) AS mic, max(country) AS country, max(currency) AS currency, 'Y' AS track
FROM exchanges WHERE exchange = 'US'
