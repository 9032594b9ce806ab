WITH g AS (SELECT DISTINCT genres FROM movies WHERE item_id IN (SELECT item_id FROM ratings WHERE rating IS NOT NULL)),
d AS (SELECT genres, CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS token_count,
             split_part(genres, '|', 1) AS first_token FROM g),
gi AS (SELECT genres, token_count, first_token,
              CAST(row_number() OVER (ORDER BY first_token, token_count, genres) AS INTEGER) AS genre_index,
              CAST(dense_rank() OVER (ORDER BY first_token) AS INTEGER) AS first_id FROM d),
R AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
heavy AS (SELECT user_id FROM R GROUP BY user_id HAVING count(*) >= 101)
SELECT R.user_id, gi.genre_index, gi.genres, count(*) AS n
FROM R JOIN movies m ON R.item_id = m.item_id JOIN gi ON gi.genres = m.genres
WHERE R.user_id IN (SELECT user_id FROM heavy)
GROUP BY R.user_id, gi.genre_index, gi.genres
