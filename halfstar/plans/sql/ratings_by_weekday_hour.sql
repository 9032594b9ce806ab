SELECT CAST(dayofweek(epoch_ms(ts * 1000)) + 1 AS INTEGER) AS weekday, CAST(hour(epoch_ms(ts * 1000)) AS INTEGER) AS hour, count(*) AS n, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
