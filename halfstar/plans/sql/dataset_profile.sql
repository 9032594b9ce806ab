SELECT count(*) AS n_rows, count(*) - count(rating) AS n_null_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT count(DISTINCT m.genres) + max(CASE WHEN m.genres IS NULL THEN 1 ELSE 0 END)
        FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id) AS n_genres,
       count(DISTINCT ts) AS n_timestamps, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)) AS n_repeated
FROM ratings
