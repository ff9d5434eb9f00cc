WITH lifted AS (
    SELECT
        meetings.*,
        together * (SELECT count(DISTINCT row_id) FROM cast_members)
            / (own.row_count * other.row_count) AS lift
    FROM meetings
    JOIN name_presence AS own ON own.name = meetings.name
    JOIN name_presence AS other ON other.name = partner
    WHERE together >= 3
)
SELECT *, row_number() OVER (PARTITION BY name ORDER BY lift DESC, together DESC, partner) AS rnk
FROM lifted
QUALIFY rnk <= 5
