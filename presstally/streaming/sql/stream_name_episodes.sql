WITH moments AS (
    SELECT
        name,
        published_at,
        count(*) AS uses,
        published_at > lag(published_at) OVER (PARTITION BY name ORDER BY published_at)
            + INTERVAL 6 HOUR AS after_silence
    FROM mention_rows
    WHERE published_at IS NOT NULL
    GROUP BY name, published_at
)
SELECT
    name,
    min(published_at) AS first_seen,
    max(published_at) AS last_seen,
    sum(uses)::BIGINT AS mentions
FROM (
    SELECT
        *,
        count(*) FILTER (after_silence) OVER (PARTITION BY name ORDER BY published_at) AS breaks
    FROM moments
)
GROUP BY name, breaks
