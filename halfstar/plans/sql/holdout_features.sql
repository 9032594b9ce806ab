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
HF AS (SELECT HD.line_no, HD.user_id, HD.item_id,
              CASE WHEN HS.s > 0 THEN (HD.rating - HS.a) / HS.s END AS rating_z, m.genres, HD.day, CAL.bin,
              HC.daily_count, CASE WHEN US.ls > 0 THEN (ln(HC.daily_count) - US.lm) / US.ls END AS freq_z
       FROM HD JOIN HC ON HD.user_id = HC.user_id AND HD.day = HC.day
       LEFT JOIN CAL ON HD.day = CAL.day LEFT JOIN movies m ON HD.item_id = m.item_id, HS, US)
SELECT * FROM HF
