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
MUc AS (SELECT avg(rating_z) AS mu, count(*) AS n FROM F),
Rc_0 AS (SELECT F.*, F.rating_z - MUc.mu AS res FROM F, MUc),
Ec_item AS (SELECT item_id AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rc_0 GROUP BY item_id),
Rc_1 AS (SELECT Rc_0.* REPLACE (Rc_0.res - E.b AS res), E.b AS b_item FROM Rc_0 JOIN Ec_item E ON Rc_0.item_id IS NOT DISTINCT FROM E.k),
Ec_user AS (SELECT user_id AS k, sum(res) / (count(*) + 5) AS b, count(*) AS n FROM Rc_1 GROUP BY user_id),
Rc_2 AS (SELECT Rc_1.* REPLACE (Rc_1.res - E.b AS res), E.b AS b_user FROM Rc_1 JOIN Ec_user E ON Rc_1.user_id IS NOT DISTINCT FROM E.k),
CAND AS (SELECT E.k AS item_id, E.b AS b_i FROM Ec_item E WHERE E.k IN (SELECT item_id FROM movies)),
USERS AS (SELECT DISTINCT user_id FROM F),
RATED AS (SELECT DISTINCT user_id, item_id FROM ratings),
SC AS (SELECT USERS.user_id, CAND.item_id, CAND.b_i FROM USERS CROSS JOIN CAND
       WHERE NOT EXISTS (SELECT 1 FROM RATED WHERE RATED.user_id = USERS.user_id AND RATED.item_id = CAND.item_id)),
RK AS (SELECT SC.*, row_number() OVER (PARTITION BY SC.user_id ORDER BY SC.b_i DESC, SC.item_id) AS rank FROM SC)
SELECT RK.user_id, CAST(RK.rank AS INTEGER) AS rank, RK.item_id, MUc.mu + RK.b_i + U.b AS score
FROM RK JOIN Ec_user U ON RK.user_id = U.k, MUc WHERE RK.rank <= 10
