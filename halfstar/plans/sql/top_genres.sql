WITH g AS (SELECT m.genres, count(*) AS n FROM ratings r JOIN movies m ON r.item_id = m.item_id
           WHERE r.rating IS NOT NULL GROUP BY m.genres)
SELECT CAST(row_number() OVER (ORDER BY n DESC, genres) AS INTEGER) AS rank, genres, n AS n_ratings,
       CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS token_count
FROM g ORDER BY n DESC, genres LIMIT 5
