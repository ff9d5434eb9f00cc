WITH spread AS (
    SELECT
        unnest(['day', 'week', 'month', 'year', 'all']) AS grain,
        unnest(
            [day, date_trunc('week', day), date_trunc('month', day), date_trunc('year', day), NULL]
        )::DATE AS period_start,
        name,
        mentions AS uses
    FROM date_ranks
)
SELECT
    grain, period_start, name, sum(uses)::BIGINT AS mentions,
    rank() OVER (PARTITION BY grain, period_start ORDER BY sum(uses) DESC) AS rnk
FROM spread
GROUP BY grain, period_start, name
QUALIFY rnk <= 10
