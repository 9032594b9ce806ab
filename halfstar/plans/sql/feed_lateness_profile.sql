WITH f AS (SELECT event_id, min(arrived_at) AS first_at, count(*) - 1 AS copies FROM rating_feed GROUP BY event_id),
e AS (SELECT f.event_id, f.first_at, f.copies, min(r.ts) AS ts
      FROM f JOIN rating_feed r ON r.event_id = f.event_id AND r.arrived_at = f.first_at
      GROUP BY f.event_id, f.first_at, f.copies),
l AS (SELECT copies, (epoch_us(first_at) - ts * 1000000) / 1000000.0 AS lag FROM e),
b AS (SELECT CASE WHEN lag <= 60 THEN 'le_1m' WHEN lag <= 3600 THEN '1m_1h' WHEN lag <= 86400 THEN '1h_1d'
                  WHEN lag <= 604800 THEN '1d_7d' ELSE 'gt_7d' END AS bucket, copies FROM l),
names AS (SELECT * FROM (VALUES ('le_1m'), ('1m_1h'), ('1h_1d'), ('1d_7d'), ('gt_7d')) t(bucket))
SELECT names.bucket, count(b.bucket) AS n_events, coalesce(sum(b.copies), 0) AS n_copies
FROM names LEFT JOIN b ON names.bucket = b.bucket GROUP BY names.bucket
