WITH D AS (SELECT item_id, rating, DATE '1970-01-01' + CAST(floor((ts + 43200) / 86400) AS INTEGER) AS day
           FROM ratings WHERE rating IS NOT NULL),
F AS (SELECT min(day) AS first_day FROM D),
B AS (SELECT item_id, rating,
             CASE WHEN day - first_day BETWEEN 0 AND 5180
                  THEN greatest(1, CAST(ceil(CAST(day - first_day AS DOUBLE) / 70) AS INTEGER)) END AS bin
      FROM D, F),
M AS (SELECT item_id, avg(rating) AS item_mean FROM D GROUP BY item_id)
SELECT B.item_id, B.bin, count(*) AS n, avg(B.rating) AS mean, avg(B.rating) - any_value(M.item_mean) AS drift
FROM B JOIN M ON B.item_id = M.item_id GROUP BY B.item_id, B.bin
