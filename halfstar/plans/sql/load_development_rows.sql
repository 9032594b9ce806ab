SELECT r.user_id, r.item_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
