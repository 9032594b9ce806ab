WITH d AS (SELECT user_id, DATE '1970-01-01' + CAST(floor((ts + 43200) / 86400) AS INTEGER) AS day, count(*) AS c FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2) SELECT count(*) AS n_user_days, coalesce(sum(c), 0) AS n_rows, CASE WHEN count(*) > 0 THEN sum(c) / count(*) END AS mean_per_user_day FROM d
