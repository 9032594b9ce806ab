SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, count(*) AS n, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY 1
