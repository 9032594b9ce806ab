WITH L AS (SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2),
D AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM L),
A AS (SELECT item_id, sum(d * d) AS a FROM D GROUP BY item_id HAVING sum(d * d) > 0),
P AS (SELECT x.item_id, y.item_id AS similar_id, sum(x.d * y.d) AS product, count(*) AS n_common
      FROM D x JOIN D y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2),
S AS (SELECT P.item_id, P.similar_id, P.product / sqrt(x.a * y.a) AS similarity, P.n_common
      FROM P JOIN A x ON P.item_id = x.item_id JOIN A y ON P.similar_id = y.item_id),
R AS (SELECT S.*, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 12) DESC, similar_id) AS rank FROM S)
SELECT item_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity, n_common FROM R WHERE rank <= 10
