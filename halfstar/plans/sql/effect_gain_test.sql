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
Rb_5 AS (SELECT Rb_4.* REPLACE (Rb_4.res - E.b AS res), E.b AS b_genre FROM Rb_4 JOIN Eb_genre E ON Rb_4.genres IS NOT DISTINCT FROM E.k),
H AS (
WITH c AS (SELECT line_no, regexp_replace(value, '\r$', '') AS v FROM rating_lines),
b AS (SELECT line_no, string_split(v, '::') AS p FROM c
      WHERE trim(v, ' 	') <> '' AND trim(v, ' 	') <> 'userId::movieId::rating::timestamp'),
f AS (SELECT line_no, len(p) AS nf, trim(p[1], ' 	') AS u, trim(p[2], ' 	') AS i, trim(p[3], ' 	') AS r,
             trim(p[4], ' 	') AS t FROM b)
SELECT line_no, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id, TRY_CAST(r AS DOUBLE) AS rating,
       TRY_CAST(t AS BIGINT) AS ts
FROM f
WHERE nf = 4
  AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) >= 1
  AND regexp_full_match(i, '[0-9]+') AND TRY_CAST(i AS BIGINT) >= 1
  AND regexp_full_match(r, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(r AS DOUBLE) BETWEEN 0.5 AND 5
  AND TRY_CAST(r AS DOUBLE) * 2 = floor(TRY_CAST(r AS DOUBLE) * 2)
  AND regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
HD AS (SELECT H.*, DATE '1970-01-01' + CAST(floor((H.ts + 43200) / 86400) AS INTEGER) AS day FROM H),
HS AS (SELECT avg(rating) AS a, stddev_samp(rating) AS s FROM HD),
HC AS (SELECT user_id, day, count(*) AS daily_count FROM HD GROUP BY 1, 2),
HF AS (SELECT HD.line_no, HD.user_id, HD.item_id, HD.rating, HD.ts,
              CASE WHEN HS.s > 0 THEN (HD.rating - HS.a) / HS.s END AS rating_z, m.genres, HD.day, CAL.bin,
              HC.daily_count, CASE WHEN US.ls > 0 THEN (ln(HC.daily_count) - US.lm) / US.ls END AS freq_z
       FROM HD JOIN HC ON HD.user_id = HC.user_id AND HD.day = HC.day
       LEFT JOIN CAL ON HD.day = CAL.day LEFT JOIN movies m ON HD.item_id = m.item_id, HS, US),
P AS (SELECT HF.user_id, HF.rating_z - MUb.mu AS e0, e0 - i.b AS e1, e1 - bn.b AS e2, e2 - u.b AS e3, e3 - f.b AS e4, e4 - g.b AS e5
      FROM HF CROSS JOIN MUb
      JOIN Eb_item i ON HF.item_id = i.k JOIN Eb_bin bn ON HF.bin IS NOT DISTINCT FROM bn.k
      JOIN Eb_user u ON HF.user_id = u.k JOIN Eb_frequency f ON HF.daily_count = f.k
      JOIN Eb_genre g ON HF.genres IS NOT DISTINCT FROM g.k
      WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = HF.user_id AND r.item_id = HF.item_id
                        AND r.rating = HF.rating AND r.ts = HF.ts)),
T AS (SELECT step, effect, user_id, before, after FROM (
      SELECT 1 AS step, 'item' AS effect, user_id, e0 AS before, e1 AS after FROM P
      UNION ALL SELECT 2, 'bin', user_id, e1, e2 FROM P UNION ALL SELECT 3, 'user', user_id, e2, e3 FROM P
      UNION ALL SELECT 4, 'frequency', user_id, e3, e4 FROM P UNION ALL SELECT 5, 'genre', user_id, e4, e5 FROM P)),
G AS (SELECT step, effect, count(*) AS n, count(DISTINCT user_id) AS n_users, sqrt(avg(before * before)) AS rmse_before,
             sqrt(avg(after * after)) AS rmse_after, avg(before * before - after * after) AS gain FROM T GROUP BY ALL),
U AS (SELECT T.step, T.user_id, sum(before * before - after * after - gain) AS s FROM T JOIN G ON T.step = G.step GROUP BY ALL),
E AS (SELECT G.step, CASE WHEN any_value(n_users) > 1
             THEN sqrt(any_value(n_users) / (any_value(n_users) - 1) * sum(s * s)) / any_value(n) END AS se
      FROM U JOIN G ON U.step = G.step GROUP BY G.step)
SELECT G.*, se, gain - 1.96 * se AS low, gain + 1.96 * se AS high FROM G JOIN E ON G.step = E.step
