WITH R AS (SELECT user_id, item_id, rating, year(make_timestamp(ts * 1000000)) AS y FROM ratings WHERE rating IS NOT NULL),
Y AS (SELECT DISTINCT y FROM R WHERE y > (SELECT min(y) FROM R)),
T AS (SELECT Y.y AS year, R.* FROM Y JOIN R ON R.y < Y.y),
M AS (SELECT year, avg(rating) AS mu, count(*) AS n FROM T GROUP BY year),
I AS (SELECT T.year, item_id, sum(rating - mu) / (count(*) + 5) AS b FROM T JOIN M USING (year) GROUP BY 1, 2),
U AS (SELECT T.year, user_id, sum(rating - mu - b) / (count(*) + 5) AS b
      FROM T JOIN M USING (year) JOIN I USING (year, item_id) GROUP BY 1, 2),
S AS (SELECT M.year, M.n AS n_train, R.rating, M.mu, I.b AS bi, U.b AS bu FROM R JOIN M ON R.y = M.year
      LEFT JOIN I ON I.year = R.y AND I.item_id = R.item_id LEFT JOIN U ON U.year = R.y AND U.user_id = R.user_id)
SELECT CAST(year AS INTEGER) AS year, any_value(n_train) AS n_train, count(*) AS n_test, count(bi + bu) AS n_known,
       sqrt(avg((rating - mu) ** 2)) AS rmse_mean,
       sqrt(avg((rating - mu - coalesce(bi, 0)) ** 2)) AS rmse_item,
       sqrt(avg((rating - mu - coalesce(bi, 0) - coalesce(bu, 0)) ** 2)) AS rmse_item_user,
       sqrt(avg((rating - mu - bi - bu) ** 2)) AS rmse_known
FROM S GROUP BY year
