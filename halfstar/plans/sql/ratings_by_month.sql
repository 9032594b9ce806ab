SELECT CAST(month(epoch_ms(ts * 1000)) AS INTEGER) AS month, count(*) AS n, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY 1
