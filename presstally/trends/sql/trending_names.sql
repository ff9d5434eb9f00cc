WITH scored AS (
    SELECT
        today.day,
        today.name,
        today.mentions,
        coalesce(sum(earlier.mentions), 0)::BIGINT AS prior_mentions,
        7 * today.mentions / (prior_mentions + 7) AS score
    FROM date_ranks AS today
    LEFT JOIN date_ranks AS earlier
        ON earlier.name = today.name AND today.day - earlier.day BETWEEN 1 AND 7
    GROUP BY today.day, today.name, today.mentions
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, name) AS rnk
FROM scored
QUALIFY rnk <= 10
