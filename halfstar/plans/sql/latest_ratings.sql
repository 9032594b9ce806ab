WITH R AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
k AS (SELECT user_id, item_id, max(ts) AS mts, count(*) AS n_rows FROM R GROUP BY ALL)
SELECT k.user_id, k.item_id, max(R.rating) AS rating, k.mts AS ts, k.n_rows
FROM k JOIN R ON R.user_id = k.user_id AND R.item_id = k.item_id AND R.ts = k.mts
GROUP BY k.user_id, k.item_id, k.mts, k.n_rows
