WITH FE AS (SELECT event_id, user_id, item_id, rating, ts, arrived_at FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                ORDER BY arrived_at, ts, user_id, item_id, rating NULLS FIRST) AS rn FROM rating_feed) WHERE rn = 1),
L AS (SELECT *, epoch_us(arrived_at) > (ts + 86400) * 1000000 AS late, make_timestamp((ts - ts % 3600) * 1000000) AS w FROM FE)
SELECT w AS window_start, count(*) FILTER (WHERE NOT late) AS n,
       count(rating) FILTER (WHERE NOT late) AS n_rated, avg(rating) FILTER (WHERE NOT late) AS mean_rating,
       count(*) FILTER (WHERE late) AS n_late
FROM L GROUP BY w
