WITH means AS (SELECT item_id, avg(rating) AS x FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
st AS (SELECT min(x) AS lo, (max(x) - min(x)) / 49 AS w FROM means),
lay AS (SELECT lo, w, CASE WHEN w > 0 THEN w / 2 + floor((lo - w / 2) / w) * w END AS o FROM st),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE greatest(1, CAST(ceil(round((x - o) / w, 9)) AS INTEGER)) END AS bin, lo, w, o
      FROM means, lay)
SELECT bin,
       CASE WHEN w = 0 THEN lo ELSE o + (bin - 1) * w END AS lower,
       CASE WHEN w = 0 THEN lo ELSE o + bin * w END AS upper,
       count(*) AS count
FROM b GROUP BY bin, lo, w, o
