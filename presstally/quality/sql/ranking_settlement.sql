WITH early AS (
    SELECT
        published_on AS day,
        wait_hours::BIGINT AS wait_hours,
        name,
        count(*) AS mentions,
        count(*) FILTER (loaded_at < published_on + to_hours(24 + wait_hours)) AS loaded
    FROM mention_rows, unnest([0, 2, 6, 24, 72]) AS waits (wait_hours)
    WHERE published_on IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY day, wait_hours ORDER BY loaded DESC, name) AS early_rnk,
        row_number() OVER (PARTITION BY day, wait_hours ORDER BY mentions DESC, name) AS final_rnk
    FROM early
)
SELECT
    day,
    wait_hours,
    sum(loaded) / sum(mentions) AS loaded_share,
    count(*) FILTER (final_rnk <= 10) AS final_names,
    count(*) FILTER (final_rnk <= 10 AND loaded > 0 AND early_rnk <= 10) AS names_right,
    count(*) FILTER (final_rnk <= 10 AND loaded > 0 AND early_rnk = final_rnk) AS ranks_right
FROM placed
GROUP BY ALL
