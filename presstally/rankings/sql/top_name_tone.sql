WITH tones AS (
    SELECT day_key, name AS toned_name, split_part(v2tone, ',', 1)::DOUBLE AS tone
    FROM (SELECT row_id, v2tone FROM archive WHERE regexp_matches(v2tone, '^-?\d+(\.\d+)?(,|$)'))
    JOIN cast_members USING (row_id)
)
SELECT
    day, name, mentions, rnk,
    count(tone) AS toned_rows,
    avg(tone) AS mean_tone,
    count(*) FILTER (tone < 0) AS negative_rows
FROM key_ranks
LEFT JOIN tones ON day IS NOT DISTINCT FROM day_key AND name = toned_name
WHERE rnk <= 10
GROUP BY ALL
