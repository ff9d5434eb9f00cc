WITH RECURSIVE arcs AS (
    SELECT name, partner FROM meetings WHERE together >= 2
),
origin AS (
    SELECT name FROM mention_rows GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
),
reached (name, hops, via) USING KEY (name) AS (
    SELECT name, 0::BIGINT, NULL::VARCHAR FROM origin
    UNION ALL
    SELECT partner, min(hops) + 1, min(name)
    FROM reached
    JOIN arcs USING (name)
    WHERE partner NOT IN (SELECT name FROM recurring.reached)
    GROUP BY partner
)
SELECT * FROM reached
