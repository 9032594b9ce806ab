WITH g AS (SELECT DISTINCT genres FROM movies WHERE item_id IN (SELECT item_id FROM ratings WHERE rating IS NOT NULL)),
d AS (SELECT genres, CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS token_count,
             split_part(genres, '|', 1) AS first_token FROM g),
gi AS (SELECT genres, token_count, first_token,
              CAST(row_number() OVER (ORDER BY first_token, token_count, genres) AS INTEGER) AS genre_index,
              CAST(dense_rank() OVER (ORDER BY first_token) AS INTEGER) AS first_id FROM d),
R AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
heavy AS (SELECT user_id FROM R GROUP BY user_id HAVING count(*) >= 101),
rows AS (SELECT CAST(R.user_id AS DOUBLE) AS x, CAST(gi.genre_index AS DOUBLE) AS y
  FROM R JOIN movies m ON R.item_id = m.item_id JOIN gi ON gi.genres = m.genres
  WHERE R.user_id IN (SELECT user_id FROM heavy)),
st AS (SELECT (max(x) - min(x)) / 120 AS wx, min(x) AS xlo, (max(y) - min(y)) / 120 AS wy, min(y) AS ylo FROM rows),
lay AS (SELECT wx, wy, CASE WHEN wx > 0 THEN floor(xlo / wx) * wx END AS ox, CASE WHEN wy > 0 THEN floor(ylo / wy) * wy END AS oy FROM st)
SELECT CASE WHEN wx = 0 THEN 1 ELSE greatest(1, CAST(ceil(round((x - ox) / wx, 9)) AS INTEGER)) END AS user_cell,
       CASE WHEN wy = 0 THEN 1 ELSE greatest(1, CAST(ceil(round((y - oy) / wy, 9)) AS INTEGER)) END AS genre_cell,
       count(*) AS n
FROM rows, lay GROUP BY 1, 2
