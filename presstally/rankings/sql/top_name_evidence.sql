WITH per_row AS (
    SELECT day_key, name, documentidentifier, count(*) AS uses
    FROM mention_rows
    WHERE documentidentifier IS NOT NULL
    GROUP BY day_key, name, documentidentifier, row_id
)
SELECT
    day,
    key_ranks.name,
    documentidentifier,
    max(uses) AS document_mentions,
    row_number() OVER (
        PARTITION BY day, key_ranks.name ORDER BY max(uses) DESC, documentidentifier
    ) AS place
FROM key_ranks
JOIN per_row ON day IS NOT DISTINCT FROM day_key AND key_ranks.name = per_row.name
WHERE rnk <= 10
GROUP BY day, key_ranks.name, documentidentifier
QUALIFY place <= 3
