SELECT day_key AS day, name, count(*) AS mentions
FROM mention_rows
SEMI JOIN newest_rows USING (row_id)
GROUP BY ALL
