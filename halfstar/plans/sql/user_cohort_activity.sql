WITH r AS (
    SELECT user_id, rating, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS y FROM ratings WHERE rating IS NOT NULL
), first AS (
    SELECT user_id, min(y) AS cohort FROM r GROUP BY user_id
), size AS (
    SELECT cohort, count(*) AS n_users FROM first GROUP BY cohort
), years AS (
    SELECT cohort, n_users, unnest(range(cohort, (SELECT max(y) + 1 FROM r))) AS y FROM size
), active AS (
    SELECT cohort, y, count(DISTINCT user_id) AS n_active, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM r JOIN first USING (user_id) GROUP BY cohort, y
)
SELECT cohort, CAST(y AS INTEGER) AS year, n_users, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_users AS share_active, coalesce(n_ratings, 0) AS n_ratings, mean_rating
FROM years LEFT JOIN active USING (cohort, y)
