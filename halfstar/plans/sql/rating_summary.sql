WITH r AS (SELECT rating FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT avg(rating) AS m, median(rating) AS med, count(*) AS n, stddev_samp(rating) AS sd FROM r),
c AS (SELECT avg(power(r.rating - s.m, 3)) AS m3 FROM r, s)
SELECT 'mean' AS measure, m AS value FROM s
UNION ALL SELECT 'median', med FROM s
UNION ALL SELECT 'skewness', CASE WHEN n >= 2 AND sd > 0 THEN m3 / power(sd, 3) END FROM s, c
