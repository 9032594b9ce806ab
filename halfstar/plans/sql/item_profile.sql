WITH st AS (SELECT item_id, count(rating) AS n_rated, avg(rating) AS mean_rating, median(rating) AS median_rating,
                   count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_id END) AS n_users, min(ts) AS first_ts
            FROM ratings GROUP BY item_id)
SELECT coalesce(m.item_id, st.item_id) AS item_id, m.item_id IS NOT NULL AS in_catalog, m.title, m.genres,
       CASE WHEN length(m.title) >= 5 AND regexp_full_match(substr(m.title, length(m.title) - 4, 4), '[0-9]{4}') THEN CAST(substr(m.title, length(m.title) - 4, 4) AS INTEGER) END AS release_year, coalesce(n_rated, 0) AS n_rated, mean_rating, median_rating,
       coalesce(n_users, 0) AS n_users, first_ts
FROM movies m FULL JOIN st ON m.item_id = st.item_id
