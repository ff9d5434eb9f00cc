SELECT day, to_json(list({'name': name, 'mentions': mentions} ORDER BY name))::VARCHAR AS top
FROM first_ten
GROUP BY day
