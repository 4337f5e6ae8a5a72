SELECT exchange, symbol, name, country, currency, type, track FROM tickers
WHERE exchange = 'US' AND symbol = 'AAAAA'
