WITH FE AS (SELECT event_id, user_id, item_id, rating, ts, arrived_at FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                ORDER BY arrived_at, ts, user_id, item_id, rating NULLS FIRST) AS rn FROM rating_feed) WHERE rn = 1),
K AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) AS rn
      FROM FE WHERE rating IS NOT NULL)
SELECT user_id, item_id, rating, ts, event_id FROM K WHERE rn = 1
