WITH FE AS (SELECT event_id, user_id, item_id, rating, ts, arrived_at FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                ORDER BY arrived_at, ts, user_id, item_id, rating NULLS FIRST) AS rn FROM rating_feed) WHERE rn = 1),
T AS (SELECT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL
      UNION ALL SELECT user_id, item_id, rating FROM FE WHERE rating IS NOT NULL),
M AS (SELECT avg(rating) AS mu, count(*) AS n FROM T),
I AS (SELECT item_id, sum(rating - M.mu) / (count(*) + 5) AS b, count(*) AS n FROM T, M GROUP BY item_id),
U AS (SELECT T.user_id, sum(T.rating - M.mu - I.b) / (count(*) + 5) AS b, count(*) AS n
      FROM T JOIN I ON T.item_id = I.item_id, M GROUP BY T.user_id)
SELECT 'mean' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS b, n FROM M
UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), b, n FROM I
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b, n FROM U
