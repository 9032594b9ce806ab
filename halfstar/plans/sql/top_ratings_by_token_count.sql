SELECT CAST(length(m.genres) - length(replace(m.genres, '|', '')) + 1 AS INTEGER) AS token_count, count(*) AS n
FROM ratings r JOIN movies m ON r.item_id = m.item_id WHERE r.rating = 5 GROUP BY 1
