SELECT CASE WHEN length(m.title) >= 5 AND regexp_full_match(substr(m.title, length(m.title) - 4, 4), '[0-9]{4}') THEN CAST(substr(m.title, length(m.title) - 4, 4) AS INTEGER) END AS release_year, count(DISTINCT m.title) AS n_titles FROM movies m WHERE m.item_id IN (SELECT item_id FROM ratings WHERE rating IS NOT NULL) GROUP BY 1
