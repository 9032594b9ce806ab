SELECT user_id, DATE '1970-01-01' + CAST(floor((ts + 43200) / 86400) AS INTEGER) AS day, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, avg(rating) AS mean_rating FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 50
