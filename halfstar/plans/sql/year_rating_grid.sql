SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
