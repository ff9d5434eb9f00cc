WITH folded AS (
    SELECT
        day, name, mentions AS uses,
        trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\xA0]+', ' ', 'g'), ' ') AS folded_name
    FROM key_ranks
)
SELECT
    day,
    folded_name,
    first(name ORDER BY uses DESC, name) AS label,
    count(*) AS spellings,
    sum(uses)::BIGINT AS mentions,
    rank() OVER (PARTITION BY day ORDER BY sum(uses) DESC) AS rnk
FROM folded
WHERE folded_name <> ''
GROUP BY day, folded_name
QUALIFY rnk <= 10
