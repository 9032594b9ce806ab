WITH d AS (SELECT user_id, DATE '1970-01-01' + CAST(floor((ts + 43200) / 86400) AS INTEGER) AS day, count(*) AS c FROM ratings GROUP BY 1, 2),
dd AS (SELECT user_id, count(*) AS active_days, max(c) AS max_daily FROM d GROUP BY 1),
b AS (SELECT user_id, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating,
             count(DISTINCT item_id) AS n_items, min(ts) AS first_ts, max(ts) AS last_ts
      FROM ratings GROUP BY user_id)
SELECT b.user_id, n_rows, n_rated, mean_rating, n_items, first_ts, last_ts, active_days, max_daily
FROM b JOIN dd ON b.user_id = dd.user_id
