SELECT exchange, name, mic, country, currency, track FROM exchanges WHERE exchange = 'US'
