-- Two names are one edit apart if they agree before and after a hole of at most one character.
WITH totals AS (
    SELECT name, count(*) AS mentions FROM mention_rows WHERE length(name) >= 8 GROUP BY name
),
holes AS (
    SELECT name, mentions, left(name, kept) AS front, substr(name, kept + width + 1) AS back
    FROM totals, range(length(name) + 1) AS fronts (kept), range(2) AS widths (width)
    WHERE kept + width <= length(name)
)
SELECT DISTINCT
    one.name, other.name AS variant_name, one.mentions, other.mentions AS variant_mentions
FROM holes AS one
JOIN holes AS other USING (front, back)
WHERE (-one.mentions, one.name) < (-other.mentions, other.name)
