WITH shared AS (SELECT title FROM movies GROUP BY title HAVING count(DISTINCT item_id) >= 2),
f AS (SELECT item_id,
             NOT regexp_matches(title, ' \([0-9]{4}\)$') AS title_without_year,
             (title LIKE ' %' OR title LIKE '% ') AS title_edge_space,
             title IN (SELECT title FROM shared) AS title_shared,
             (genres = '' OR genres = '(genre unknown)') AS no_genres,
             length(title) > 200 AS long_title
      FROM movies)
SELECT 'title_without_year' AS issue, count(*) FILTER (WHERE title_without_year) AS n_movies,
       min(item_id) FILTER (WHERE title_without_year) AS first_item_id FROM f
UNION ALL SELECT 'title_edge_space', count(*) FILTER (WHERE title_edge_space), min(item_id) FILTER (WHERE title_edge_space) FROM f
UNION ALL SELECT 'title_shared', count(*) FILTER (WHERE title_shared), min(item_id) FILTER (WHERE title_shared) FROM f
UNION ALL SELECT 'no_genres', count(*) FILTER (WHERE no_genres), min(item_id) FILTER (WHERE no_genres) FROM f
UNION ALL SELECT 'long_title', count(*) FILTER (WHERE long_title), min(item_id) FILTER (WHERE long_title) FROM f
