SELECT user_id, DATE '1970-01-01' + CAST(floor((ts + 43200) / 86400) AS INTEGER) AS day, count(*) AS n FROM ratings WHERE rating IS NOT NULL AND user_id = 13 GROUP BY 1, 2
