SELECT DISTINCT genres, CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS token_count
FROM movies WHERE item_id IN (SELECT item_id FROM ratings WHERE rating IS NOT NULL)
