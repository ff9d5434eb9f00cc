WITH RECURSIVE last_edits AS (
    SELECT * FROM name_aliases QUALIFY alias_id = max(alias_id) OVER (PARTITION BY alias_name)
),
links AS (
    SELECT alias_name, target_name FROM last_edits WHERE target_name <> alias_name
),
reachable AS (
    SELECT alias_name, target_name FROM links
    UNION
    SELECT reachable.alias_name, links.target_name
    FROM reachable
    JOIN links ON links.alias_name = reachable.target_name
),
renamed AS (
    SELECT day, coalesce(target_name, name) AS name, mentions AS uses
    FROM key_ranks
    LEFT JOIN (
        SELECT * FROM reachable WHERE target_name NOT IN (SELECT alias_name FROM links)
    ) ON alias_name = name
)
SELECT
    day,
    name,
    sum(uses)::BIGINT AS mentions,
    rank() OVER (PARTITION BY day ORDER BY sum(uses) DESC) AS rnk,
    count(*) AS merged_names
FROM renamed
GROUP BY day, name
QUALIFY rnk <= 10
