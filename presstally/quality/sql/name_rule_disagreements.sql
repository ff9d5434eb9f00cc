SELECT
    name,
    count(*) FILTER (name_rule = 'strip') AS strip_mentions,
    count(*) FILTER (name_rule = 'head') AS head_mentions,
    count(*) FILTER (name_rule = 'tokens') AS tokens_mentions,
    count(*) FILTER (name_rule = 'clean') AS clean_mentions
FROM rule_mentions
GROUP BY name
HAVING strip_mentions <> head_mentions
    OR head_mentions <> tokens_mentions
    OR tokens_mentions <> clean_mentions
