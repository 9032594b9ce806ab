WITH FE AS (SELECT event_id, user_id, item_id, rating, ts, arrived_at FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                ORDER BY arrived_at, ts, user_id, item_id, rating NULLS FIRST) AS rn FROM rating_feed) WHERE rn = 1)
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, max(ts) AS last_ts,
       item_id IN (SELECT item_id FROM movies) AS in_catalog
FROM FE WHERE rating IS NOT NULL GROUP BY item_id
