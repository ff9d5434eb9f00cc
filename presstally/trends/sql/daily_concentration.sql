SELECT
    day,
    sum(uses)::BIGINT AS mentions,
    count(*) AS distinct_names,
    count(*) FILTER (day = debut) AS new_names,
    sum(share) FILTER (place <= 10) AS top_ten_share,
    sum(-share * log2(share)) AS entropy_bits
FROM (
    SELECT
        day,
        mentions AS uses,
        mentions / sum(mentions) OVER (PARTITION BY day) AS share,
        row_number() OVER (PARTITION BY day ORDER BY mentions DESC) AS place,
        min(day) OVER (PARTITION BY name) AS debut
    FROM date_ranks
)
GROUP BY day
