WITH g AS (SELECT DISTINCT genres FROM movies WHERE item_id IN (SELECT item_id FROM ratings WHERE rating IS NOT NULL)),
d AS (SELECT genres, CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS token_count,
             split_part(genres, '|', 1) AS first_token FROM g),
gi AS (SELECT genres, token_count, first_token,
              CAST(row_number() OVER (ORDER BY first_token, token_count, genres) AS INTEGER) AS genre_index,
              CAST(dense_rank() OVER (ORDER BY first_token) AS INTEGER) AS first_id FROM d)
SELECT first_id, first_token, count(*) AS n_genres FROM gi GROUP BY first_id, first_token
