WITH y AS (SELECT CAST(year(epoch_ms(ts * 1000)) AS DOUBLE) AS year, avg(rating) AS mean
           FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
SELECT count(*) AS n_years,
       CASE WHEN count(*) >= 2 AND stddev_samp(year) > 0 AND stddev_samp(mean) > 0
            THEN covar_samp(year, mean) / (stddev_samp(year) * stddev_samp(mean)) END AS r
FROM y
