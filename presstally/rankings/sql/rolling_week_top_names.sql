SELECT
    day, name, sum(uses)::BIGINT AS mentions,
    rank() OVER (PARTITION BY day ORDER BY sum(uses) DESC) AS rnk
FROM (SELECT day + unnest(range(7))::INTEGER AS day, name, mentions AS uses FROM date_ranks)
GROUP BY day, name
QUALIFY rnk <= 10
