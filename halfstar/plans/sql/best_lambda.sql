SELECT lam, rmse FROM (
WITH D AS (SELECT r.user_id, r.item_id, r.rating, r.ts, m.genres,
              DATE '1970-01-01' + CAST(floor((r.ts + 43200) / 86400) AS INTEGER) AS day
       FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id WHERE r.rating IS NOT NULL),
S AS (SELECT avg(rating) AS mu, stddev_samp(rating) AS sd, min(day) AS first_day FROM D),
UD AS (SELECT user_id, day, count(*) AS daily_count, ln(count(*)) AS log_count FROM D GROUP BY 1, 2),
US AS (SELECT avg(log_count) AS lm, stddev_samp(log_count) AS ls FROM UD),
CAL AS (SELECT DISTINCT D.day, CASE WHEN D.day - S.first_day BETWEEN 0 AND 5180
               THEN greatest(1, CAST(ceil(CAST(D.day - S.first_day AS DOUBLE) / 70) AS INTEGER)) END AS bin
        FROM D, S),
F AS (SELECT D.user_id, D.item_id, D.ts, D.rating,
             CASE WHEN S.sd > 0 THEN (D.rating - S.mu) / S.sd END AS rating_z, D.genres, D.day, CAL.bin,
             UD.daily_count, CASE WHEN US.ls > 0 THEN (UD.log_count - US.lm) / US.ls END AS freq_z
      FROM D JOIN UD ON D.user_id = UD.user_id AND D.day = UD.day JOIN CAL ON D.day = CAL.day, S, US),
FE AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                ORDER BY arrived_at, ts, user_id, item_id, rating NULLS FIRST) AS rn FROM rating_feed) WHERE rn = 1),
TS AS (SELECT FE.event_id, FE.user_id, FE.item_id, (FE.rating - S.mu) / S.sd AS y FROM FE, S
       WHERE FE.rating IS NOT NULL AND FE.user_id IN (SELECT user_id FROM F) AND FE.item_id IN (SELECT item_id FROM F)),
M0 AS (SELECT avg(rating_z) AS mu FROM F),
IT AS (SELECT item_id, sum(rating_z - M0.mu) AS s_i, count(*) AS n_i FROM F, M0 GROUP BY item_id),
LG AS (SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(0, 41) t(i)),
BI AS (SELECT IT.item_id, LG.lam, IT.s_i / (IT.n_i + LG.lam) AS b_i FROM IT, LG),
BU AS (SELECT F.user_id, BI.lam, sum(F.rating_z - M0.mu - BI.b_i) / (count(*) + BI.lam) AS b_u
       FROM F JOIN BI ON F.item_id = BI.item_id, M0 GROUP BY F.user_id, BI.lam)
SELECT LG.lam, sqrt(avg(power(TS.y - (M0.mu + BI.b_i + BU.b_u), 2))) AS rmse,
       sqrt(avg(power(TS.y - (M0.mu + BI.b_i + BU.b_u), 2))) * any_value(S.sd) AS rmse_stars
FROM TS CROSS JOIN LG CROSS JOIN M0 CROSS JOIN S
JOIN BI ON BI.item_id = TS.item_id AND BI.lam = LG.lam JOIN BU ON BU.user_id = TS.user_id AND BU.lam = LG.lam
GROUP BY LG.lam
) WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1
