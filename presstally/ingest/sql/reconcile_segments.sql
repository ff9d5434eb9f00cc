SELECT
    file_name,
    count(line_no) AS line_count,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS found_bytes,
    CASE
        WHEN slot_at IS NULL THEN 'unlisted'
        WHEN line_count = 0 THEN 'missing'
        WHEN listed_bytes IS NULL THEN 'unsized'
        WHEN found_bytes < listed_bytes THEN 'short'
        WHEN found_bytes > listed_bytes THEN 'long'
        ELSE 'complete'
    END AS status,
    floor((epoch_us(arrived_at) - epoch_us(slot_at)) / 1e6)::BIGINT AS delay_seconds
FROM segments
FULL JOIN segment_text USING (file_name)
GROUP BY file_name, slot_at, listed_bytes, arrived_at
