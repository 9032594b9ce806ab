WITH g AS (
  SELECT 'ratings' AS table_name, user_id IN (13, 9999999) AS gone FROM ratings
  UNION ALL SELECT 'rating_feed', user_id IN (13, 9999999) FROM rating_feed
  UNION ALL SELECT 'rating_lines', regexp_matches(value, '^[ \t]*0*(13|9999999)([^0-9]|$)') FROM rating_lines)
SELECT table_name, count(*) FILTER (gone) AS n_removed, count(*) FILTER (NOT gone) AS n_left FROM g GROUP BY table_name
