WITH forms AS (
    SELECT
        min(referent_id) AS referent_id, full_name, associates, usual_themes,
        unnest(list_distinct(list_append(coalesce(short_forms, []), full_name))) AS name
    FROM referents
    GROUP BY full_name, short_forms, associates, usual_themes
), written AS (
    SELECT row_id, name, count(*) AS mentions, list(name) OVER (PARTITION BY row_id) AS companions
    FROM mention_rows
    GROUP BY row_id, name
), candidates AS (
    SELECT
        row_id, name, mentions, referent_id,
        full_name = name AND count(*) OVER (PARTITION BY row_id, name) = 1 AS is_sole,
        3 * len([c FOR c IN companions IF c <> name AND list_contains(associates, c)])
        + coalesce(len([
            t FOR t IN list_distinct(string_split(themes, ';'))
            IF t <> '' AND list_contains(usual_themes, t)
        ]), 0) AS score
    FROM written JOIN archive USING (row_id) LEFT JOIN forms USING (name)
), settled AS (
    SELECT
        name, mentions, min(referent_id) AS best,
        CASE
            WHEN best IS NULL THEN 'unknown'
            WHEN bool_or(is_sole) THEN 'name'
            WHEN count(*) = 1 AND max(score) > 0 THEN 'context'
            ELSE 'open'
        END AS basis
    FROM (FROM candidates QUALIFY score = max(score) OVER (PARTITION BY row_id, name))
    GROUP BY row_id, name, mentions
)
SELECT
    name,
    CASE WHEN basis IN ('name', 'context') THEN best END AS referent_id,
    basis,
    sum(mentions)::BIGINT AS mentions
FROM settled
GROUP BY ALL
