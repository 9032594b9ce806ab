WITH R AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
k AS (SELECT user_id, item_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM R GROUP BY ALL
      HAVING min(ts) < max(ts))
SELECT k.user_id, k.item_id, k.n_rows, k.first_ts, k.last_ts,
       (SELECT min(rating) FROM R WHERE R.user_id = k.user_id AND R.item_id = k.item_id AND R.ts = k.first_ts) AS first_rating,
       (SELECT max(rating) FROM R WHERE R.user_id = k.user_id AND R.item_id = k.item_id AND R.ts = k.last_ts) AS last_rating
FROM k
