SELECT CASE WHEN length(m.title) >= 5 AND regexp_full_match(substr(m.title, length(m.title) - 4, 4), '[0-9]{4}') THEN CAST(substr(m.title, length(m.title) - 4, 4) AS INTEGER) END AS release_year, count(*) AS n, avg(r.rating) AS mean FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id WHERE r.rating IS NOT NULL GROUP BY 1
