SELECT
    day,
    name,
    rnk,
    previous_rnk,
    CASE
        WHEN previous_rnk IS NULL THEN 'entered'
        WHEN rnk IS NULL THEN 'left'
        WHEN rnk < previous_rnk THEN 'up'
        WHEN rnk > previous_rnk THEN 'down'
        ELSE 'same'
    END AS movement
FROM (SELECT day, name, rnk FROM date_ranks WHERE rnk <= 10) AS today
FULL JOIN (
    SELECT day + 1 AS day, name, rnk AS previous_rnk FROM date_ranks WHERE rnk <= 10
) AS yesterday USING (day, name)
WHERE day IN (SELECT day FROM date_ranks)
