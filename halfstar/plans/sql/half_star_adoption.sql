SELECT CAST(date_trunc('month', epoch_ms(ts * 1000)) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE rating <> floor(rating)) AS n_half,
       count(*) FILTER (WHERE rating <> floor(rating)) / count(*) AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
