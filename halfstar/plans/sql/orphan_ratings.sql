SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
