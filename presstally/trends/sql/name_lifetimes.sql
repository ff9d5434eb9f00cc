SELECT *
FROM (
    SELECT
        name,
        min(published_at) AS first_seen,
        max(published_at) AS last_seen,
        first(sourcecommonname ORDER BY published_at, sourcecommonname NULLS LAST) AS first_source,
        count(*) AS mentions
    FROM mention_rows
    WHERE published_at IS NOT NULL
    GROUP BY name
)
JOIN (
    SELECT
        name,
        count(*) AS name_days,
        first(day ORDER BY mentions DESC, day) AS peak_day,
        max(mentions) AS peak_mentions
    FROM date_ranks
    GROUP BY name
) USING (name)
