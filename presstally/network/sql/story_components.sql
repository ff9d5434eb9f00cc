WITH RECURSIVE arcs AS (
    SELECT meetings.name, partner
    FROM meetings
    JOIN name_presence AS own ON own.name = meetings.name
    JOIN name_presence AS other ON other.name = partner
    WHERE together >= 2 AND 5 * together >= own.row_count + other.row_count - together
),
reachable AS (
    SELECT name AS start, name FROM arcs GROUP BY name HAVING name < min(partner)
    UNION
    SELECT start, partner FROM reachable JOIN arcs USING (name) WHERE partner > start
)
SELECT name, min(start) AS story, count(*) OVER (PARTITION BY min(start)) AS story_size
FROM reachable
GROUP BY name
