WITH im AS (SELECT avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
um AS (SELECT avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY user_id HAVING count(*) >= 100)
SELECT 'item' AS population, count(*) AS n_groups, avg(x) AS mean_of_means, median(x) AS median_of_means FROM im
UNION ALL
SELECT 'user', count(*), avg(x), median(x) FROM um
