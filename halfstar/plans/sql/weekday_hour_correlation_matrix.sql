WITH c AS (SELECT CAST(dayofweek(epoch_ms(ts * 1000)) + 1 AS DOUBLE) AS weekday,
                  CAST(hour(epoch_ms(ts * 1000)) AS DOUBLE) AS hour, avg(rating) AS mean,
                  CAST(count(*) AS DOUBLE) AS count
           FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
cells AS (SELECT row_number() OVER () AS cell, * FROM c),
long AS (SELECT cell, 'weekday' AS var, weekday AS v FROM cells UNION ALL
         SELECT cell, 'hour', hour FROM cells UNION ALL
         SELECT cell, 'mean', mean FROM cells UNION ALL
         SELECT cell, 'count', count FROM cells)
SELECT a.var AS x, b.var AS y,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN CASE WHEN a.var = b.var THEN 1.0
                      ELSE covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END END AS r
FROM long a JOIN long b ON a.cell = b.cell GROUP BY a.var, b.var
