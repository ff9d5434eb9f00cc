SELECT
    file_name,
    line_no,
    len(fields) AS field_count,
    CASE
        WHEN line_text = '' THEN 'blank'
        WHEN len(fields) <> 27 THEN 'width'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{14}')
            OR fields[2] < '0001'
            OR try_strptime(fields[2], '%Y%m%d%H%M%S') IS NULL THEN 'date'
        WHEN fields[3] <> '' AND (
            NOT regexp_full_match(fields[3], '[+-]?[0-9]+')
            OR try_cast(fields[3] AS INTEGER) IS NULL
        ) THEN 'collection'
        WHEN list_bool_or([starts_with(field, '"') FOR field IN fields]) THEN 'quote'
    END AS reason
FROM segment_text
WHERE reason IS NOT NULL
