SELECT CAST(hour(epoch_ms(ts * 1000)) AS INTEGER) AS hour, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY 1
