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
MUb AS (SELECT avg(rating_z) AS mu, count(*) AS n FROM F),
Rb_0 AS (SELECT F.*, F.rating_z - MUb.mu AS res FROM F, MUb),
Eb_item AS (SELECT item_id AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rb_0 GROUP BY item_id),
Rb_1 AS (SELECT Rb_0.* REPLACE (Rb_0.res - E.b AS res), E.b AS b_item FROM Rb_0 JOIN Eb_item E ON Rb_0.item_id IS NOT DISTINCT FROM E.k),
Eb_bin AS (SELECT bin AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rb_1 GROUP BY bin),
Rb_2 AS (SELECT Rb_1.* REPLACE (Rb_1.res - E.b AS res), E.b AS b_bin FROM Rb_1 JOIN Eb_bin E ON Rb_1.bin IS NOT DISTINCT FROM E.k),
Eb_user AS (SELECT user_id AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rb_2 GROUP BY user_id),
Rb_3 AS (SELECT Rb_2.* REPLACE (Rb_2.res - E.b AS res), E.b AS b_user FROM Rb_2 JOIN Eb_user E ON Rb_2.user_id IS NOT DISTINCT FROM E.k),
Eb_frequency AS (SELECT daily_count AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rb_3 GROUP BY daily_count),
Rb_4 AS (SELECT Rb_3.* REPLACE (Rb_3.res - E.b AS res), E.b AS b_frequency FROM Rb_3 JOIN Eb_frequency E ON Rb_3.daily_count IS NOT DISTINCT FROM E.k),
Eb_genre AS (SELECT genres AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rb_4 GROUP BY genres),
Rb_5 AS (SELECT Rb_4.* REPLACE (Rb_4.res - E.b AS res), E.b AS b_genre FROM Rb_4 JOIN Eb_genre E ON Rb_4.genres IS NOT DISTINCT FROM E.k)
SELECT 'mean' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS b, n FROM MUb
UNION ALL SELECT 'item', CAST(k AS VARCHAR), b, n FROM Eb_item
UNION ALL SELECT 'bin', CAST(k AS VARCHAR), b, n FROM Eb_bin
UNION ALL SELECT 'user', CAST(k AS VARCHAR), b, n FROM Eb_user
UNION ALL SELECT 'frequency', CAST(k AS VARCHAR), b, n FROM Eb_frequency
UNION ALL SELECT 'genre', CAST(k AS VARCHAR), b, n FROM Eb_genre
