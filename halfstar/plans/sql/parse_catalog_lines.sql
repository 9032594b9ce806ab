WITH c AS (SELECT line_no, regexp_replace(value, '\r$', '') AS v FROM catalog_lines),
k AS (SELECT line_no, v, strpos(v, '::') AS p1 FROM c WHERE trim(v, ' 	') <> ''),
s AS (SELECT line_no,
             CASE WHEN p1 = 0 THEN v ELSE substr(v, 1, p1 - 1) END AS f1,
             CASE WHEN p1 = 0 THEN NULL ELSE substr(v, p1 + 2) END AS rest FROM k),
t AS (SELECT line_no, f1,
             CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
                  ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
             CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
      FROM s),
i AS (SELECT line_no, title, genres,
             CASE WHEN regexp_full_match(trim(f1, ' 	'), '[0-9]+') AND TRY_CAST(trim(f1, ' 	') AS BIGINT) >= 1
                  THEN TRY_CAST(trim(f1, ' 	') AS BIGINT) END AS item_id FROM t)
SELECT line_no, item_id, title, genres, (item_id IS NOT NULL AND trim(title, ' 	') <> '') AS valid FROM i
