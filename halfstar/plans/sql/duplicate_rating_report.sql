SELECT user_id, item_id, rating, ts, count(*) AS copies FROM ratings GROUP BY ALL HAVING count(*) >= 2
