WITH valid AS (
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
)
SELECT DISTINCT user_id, item_id, rating, ts FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM ratings a WHERE a.user_id = v.user_id AND a.item_id = v.item_id
                  AND a.rating = v.rating AND a.ts = v.ts)
