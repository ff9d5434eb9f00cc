WITH languages AS (
    SELECT
        row_id,
        CASE
            WHEN coalesce(translationinfo, '') = '' THEN 'untranslated'
            WHEN split_part(translationinfo, ';', 1) LIKE 'srclc:_%'
            THEN substr(split_part(translationinfo, ';', 1), 7)
            ELSE 'unknown'
        END AS source_language
    FROM archive
)
SELECT
    day_key AS day, source_language, name, count(*) AS mentions,
    row_number() OVER (PARTITION BY day_key, source_language ORDER BY count(*) DESC, name) AS rnk
FROM mention_rows
JOIN languages USING (row_id)
GROUP BY day_key, source_language, name
QUALIFY rnk <= 10
