WITH f AS (SELECT event_id, min(arrived_at) AS first_at FROM rating_feed GROUP BY event_id),
e AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.event_id
                     ORDER BY r.arrived_at, r.ts, r.user_id, r.item_id, r.rating NULLS FIRST) AS rn
                     FROM rating_feed r) WHERE rn = 1)
SELECT item_id, count(*) AS n_events, count(rating) AS n_rated, min(arrived_at) AS first_arrival,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM e WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
