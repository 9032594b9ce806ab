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
MUa AS (SELECT avg(rating_z) AS mu, count(*) AS n FROM F),
Ra_0 AS (SELECT F.*, F.rating_z - MUa.mu AS res FROM F, MUa),
Ea_item AS (SELECT item_id AS k, sum(res) / (count(*) + 0) AS b, count(*) AS n FROM Ra_0 GROUP BY item_id),
Ra_1 AS (SELECT Ra_0.* REPLACE (Ra_0.res - E.b AS res), E.b AS b_item FROM Ra_0 JOIN Ea_item E ON Ra_0.item_id IS NOT DISTINCT FROM E.k),
Ea_bin AS (SELECT bin AS k, sum(res) / (count(*) + 0) AS b, count(*) AS n FROM Ra_1 GROUP BY bin),
Ra_2 AS (SELECT Ra_1.* REPLACE (Ra_1.res - E.b AS res), E.b AS b_bin FROM Ra_1 JOIN Ea_bin E ON Ra_1.bin IS NOT DISTINCT FROM E.k),
Ea_user AS (SELECT user_id AS k, sum(res) / (count(*) + 0) AS b, count(*) AS n FROM Ra_2 GROUP BY user_id),
Ra_3 AS (SELECT Ra_2.* REPLACE (Ra_2.res - E.b AS res), E.b AS b_user FROM Ra_2 JOIN Ea_user E ON Ra_2.user_id IS NOT DISTINCT FROM E.k),
Ea_frequency AS (SELECT daily_count AS k, sum(res) / (count(*) + 0) AS b, count(*) AS n FROM Ra_3 GROUP BY daily_count),
Ra_4 AS (SELECT Ra_3.* REPLACE (Ra_3.res - E.b AS res), E.b AS b_frequency FROM Ra_3 JOIN Ea_frequency E ON Ra_3.daily_count IS NOT DISTINCT FROM E.k),
Ea_genre AS (SELECT genres AS k, sum(res) / (count(*) + 0) AS b, count(*) AS n FROM Ra_4 GROUP BY genres),
Ra_5 AS (SELECT Ra_4.* REPLACE (Ra_4.res - E.b AS res), E.b AS b_genre FROM Ra_4 JOIN Ea_genre E ON Ra_4.genres IS NOT DISTINCT FROM E.k),
L AS (SELECT * FROM (SELECT 'mean' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS b, n FROM MUa
UNION ALL SELECT 'item', CAST(k AS VARCHAR), b, n FROM Ea_item
UNION ALL SELECT 'bin', CAST(k AS VARCHAR), b, n FROM Ea_bin
UNION ALL SELECT 'user', CAST(k AS VARCHAR), b, n FROM Ea_user
UNION ALL SELECT 'frequency', CAST(k AS VARCHAR), b, n FROM Ea_frequency
UNION ALL SELECT 'genre', CAST(k AS VARCHAR), b, n FROM Ea_genre) WHERE effect <> 'mean'),
ST AS (SELECT effect, min(b) AS lo, (max(b) - min(b)) / 34 AS w FROM L GROUP BY effect),
LAY AS (SELECT effect, lo, w, CASE WHEN w > 0 THEN w / 2 + floor((lo - w / 2) / w) * w END AS o FROM ST),
BN AS (SELECT L.effect, CASE WHEN w = 0 THEN 1 ELSE greatest(1, CAST(ceil(round((b - o) / w, 9)) AS INTEGER)) END AS bin,
              lo, w, o FROM L JOIN LAY ON L.effect = LAY.effect)
SELECT effect, bin, CASE WHEN w = 0 THEN lo ELSE o + (bin - 1) * w END AS lower,
       CASE WHEN w = 0 THEN lo ELSE o + bin * w END AS upper, count(*) AS count
FROM BN GROUP BY effect, bin, lo, w, o
