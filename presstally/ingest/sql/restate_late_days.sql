SELECT
    day,
    name,
    early.mentions AS first_mentions,
    early.rnk AS first_rnk,
    complete.mentions AS final_mentions,
    complete.rnk AS final_rnk
FROM (SELECT * FROM on_time_ranks WHERE rnk <= 10) AS early
FULL JOIN (SELECT * FROM date_ranks WHERE rnk <= 10) AS complete USING (day, name)
