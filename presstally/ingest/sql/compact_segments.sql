SELECT
    substr(file_name, 1, 8) AS file_day,
    count(DISTINCT file_name) AS source_files,
    count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS total_bytes
FROM segment_text
GROUP BY file_day
