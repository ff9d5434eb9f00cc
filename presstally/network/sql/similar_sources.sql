WITH cells AS (
    SELECT sourcecommonname, name, count(*) AS uses
    FROM mention_rows
    WHERE sourcecommonname IS NOT NULL
    GROUP BY ALL
),
major_cells AS (
    SELECT *, sqrt(sum(uses * uses) OVER (PARTITION BY sourcecommonname)) AS norm
    FROM cells
    QUALIFY 1000 * sum(uses) OVER (PARTITION BY sourcecommonname) >= sum(uses) OVER ()
),
cosines AS (
    SELECT
        one.sourcecommonname,
        other.sourcecommonname AS other_source,
        sum(one.uses * other.uses) / any_value(one.norm * other.norm) AS similarity
    FROM major_cells AS one
    JOIN major_cells AS other USING (name)
    WHERE one.sourcecommonname <> other.sourcecommonname
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY sourcecommonname ORDER BY round(similarity, 9) DESC, other_source
    ) AS rnk
FROM cosines
QUALIFY rnk <= 5
