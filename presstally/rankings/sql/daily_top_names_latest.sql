SELECT
    day_key AS day, name, count(*) AS mentions,
    rank() OVER (PARTITION BY day_key ORDER BY count(*) DESC) AS rnk
FROM mention_rows
SEMI JOIN newest_rows USING (row_id)
GROUP BY day_key, name
QUALIFY rnk <= 10
