SELECT
    format(
        '({},List({}))',
        coalesce(day, 'null'),
        string_agg(format('({},{})', name, mentions), ', ' ORDER BY place)
    ) AS line
FROM first_ten
GROUP BY day
