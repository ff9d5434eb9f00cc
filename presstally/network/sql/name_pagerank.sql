WITH RECURSIVE arcs AS (
    SELECT name, partner, together / sum(together) OVER (PARTITION BY name) AS share
    FROM meetings
    WHERE together >= 2
),
linked AS (
    SELECT name, count(*) AS degree, count(*) OVER () AS size FROM arcs GROUP BY name
),
scores AS (
    SELECT 0 AS step, size, name, 1 / size AS score FROM linked
    UNION ALL
    SELECT step + 1, size, partner, 0.15::DOUBLE / size + 0.85 * sum(score * share)
    FROM scores
    JOIN arcs USING (name)
    WHERE step < 20
    GROUP BY step, size, partner
)
SELECT name, degree, score FROM linked JOIN scores USING (name) WHERE step = 20
