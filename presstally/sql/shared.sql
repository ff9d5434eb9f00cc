-- Named steps that the SQL statements of all jobs may use, in DuckDB's dialect. They are written
-- for plainness, not speed, and share no logic with the Spark jobs that they are compared with.
archive AS (
    SELECT
        row_number() OVER () AS row_id,
        *,
        substr(pubdate, 1, 8) AS day_key,
        CASE
            WHEN regexp_full_match(pubdate, '[0-9]{14}') AND pubdate >= '0001'
            THEN try_strptime(pubdate, '%Y%m%d%H%M%S')
        END AS published_at,
        published_at::DATE AS published_on
    FROM articles
),
list_entries AS (
    SELECT *, split_part(entry, ',', 1) AS name
    FROM (
        SELECT
            row_id, gkgrecordid, sourcecommonname, documentidentifier,
            loaded_at, day_key, published_at, published_on,
            unnest(string_split(allnames, ';')) AS entry,
            generate_subscripts(string_split(allnames, ';'), 1) AS entry_no
        FROM archive
    )
),
mention_rows AS (
    SELECT *, try_cast(regexp_extract(entry, ',([0-9]{1,9})$', 1) AS BIGINT) AS char_offset
    FROM list_entries
    WHERE name <> '' AND NOT contains(name, 'Category')
),
key_ranks AS (
    SELECT
        day_key AS day, name, count(*) AS mentions,
        rank() OVER (PARTITION BY day_key ORDER BY count(*) DESC) AS rnk
    FROM mention_rows
    GROUP BY day_key, name
),
date_ranks AS (
    SELECT
        published_on AS day, name, count(*) AS mentions,
        rank() OVER (PARTITION BY published_on ORDER BY count(*) DESC) AS rnk
    FROM mention_rows
    WHERE published_on IS NOT NULL
    GROUP BY published_on, name
),
on_time_ranks AS (
    SELECT
        published_on AS day, name, count(*) AS mentions,
        rank() OVER (PARTITION BY published_on ORDER BY count(*) DESC) AS rnk
    FROM mention_rows
    WHERE loaded_at < published_on + INTERVAL 26 HOUR
    GROUP BY published_on, name
),
first_ten AS (
    SELECT day, name, mentions, row_number() OVER by_count AS place
    FROM key_ranks
    WINDOW by_count AS (PARTITION BY day ORDER BY mentions DESC, name)
    QUALIFY place <= 10
),
newest_rows AS (
    SELECT row_id, gkgrecordid, pubdate, allnames
    FROM archive
    QUALIFY gkgrecordid IS NULL OR row_number() OVER (
        PARTITION BY gkgrecordid
        ORDER BY loaded_at DESC, allnames DESC NULLS LAST, pubdate DESC NULLS LAST
    ) = 1
),
trimmed_lists AS (
    SELECT
        gkgrecordid,
        day_key AS day,
        CASE
            WHEN regexp_full_match(allnames, ';+') THEN []
            ELSE string_split(regexp_replace(allnames, ';+$', ''), ';')
        END AS entries,
        [
            CASE
                WHEN regexp_full_match(entry, ',+') THEN []
                ELSE string_split(regexp_replace(entry, ',+$', ''), ',')
            END
            FOR entry IN entries
        ] AS parts
    FROM archive
    WHERE allnames IS NOT NULL
),
stripped_entries AS (
    SELECT
        day_key AS day,
        unnest(string_split(regexp_replace(allnames, ',[0-9]+', '', 'g'), ';')) AS name
    FROM archive
),
unmarked_entries AS (
    SELECT *
    FROM (SELECT day, unnest(entries) AS entry, unnest(parts) AS tokens FROM trimmed_lists)
    WHERE NOT contains(entry, 'Category')
),
rule_mentions AS (
    SELECT 'strip' AS name_rule, day, name
    FROM stripped_entries
    WHERE NOT contains(name, 'Category')
    UNION ALL
    SELECT 'head', day, split_part(entry, ',', 1) FROM unmarked_entries
    UNION ALL
    SELECT 'tokens', day, token
    FROM (SELECT day, unnest(tokens) AS token FROM unmarked_entries)
    WHERE NOT regexp_full_match(token, '[0-9]+')
    UNION ALL
    SELECT 'clean', day_key, name FROM mention_rows
),
rule_ranks AS (
    SELECT
        name_rule, day, name, count(*) AS mentions,
        rank() OVER (PARTITION BY name_rule, day ORDER BY count(*) DESC) AS rnk
    FROM rule_mentions
    GROUP BY name_rule, day, name
),
cast_members AS (
    SELECT DISTINCT row_id, day_key, sourcecommonname, name FROM mention_rows
),
name_presence AS (
    SELECT name, count(*) AS row_count FROM cast_members GROUP BY name
),
meetings AS (
    SELECT one.name, other.name AS partner, count(*) AS together
    FROM cast_members AS one
    JOIN cast_members AS other ON one.row_id = other.row_id AND one.name <> other.name
    GROUP BY ALL
),
segment_text AS (
    SELECT *, string_split(line_text, chr(9)) AS fields
    FROM segment_lines
    WHERE ends_with(file_name, '.gkg.csv')
),
strict_records AS (
    SELECT
        file_name,
        line_no,
        nullif(fields[1], '') AS gkgrecordid,
        nullif(fields[2], '') AS pubdate,
        nullif(fields[24], '') AS allnames
    FROM segment_text
    WHERE len(fields) = 27
),
strict_top_ten AS (
    SELECT
        day, name, count(*) AS mentions,
        row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, name) AS rnk
    FROM (
        SELECT
            substr(pubdate, 1, 8) AS day,
            split_part(unnest(string_split(allnames, ';')), ',', 1) AS name
        FROM strict_records
    )
    WHERE name <> '' AND NOT contains(name, 'Category')
    GROUP BY day, name
    QUALIFY rnk <= 10
),
-- A leading quote runs to the next unescaped one, even past tabs, or else to the end of the line.
-- It stays only if it is closed before its field ends.
lenient_fields AS (
    SELECT
        [
            nullif(
                CASE
                    WHEN regexp_full_match(field, '"([^"\\]|\\.)*"?')
                    THEN regexp_replace(field, '\\(["\\])|"', '\1', 'g')
                    ELSE field
                END,
                ''
            )
            FOR field IN regexp_extract_all(
                chr(9) || line_text, '\t((?:"(?:[^"\\]|\\.)*)?[^\t]*)', 1
            )
        ] AS field,
        CASE
            WHEN regexp_full_match(field[2], '[0-9]{14}') AND field[2] >= '0001'
            THEN try_strptime(field[2], '%Y%m%d%H%M%S')
        END AS published_at
    FROM segment_text
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
lenient_records AS (
    SELECT
        field[1] AS gkgrecordid,
        field[2] AS pubdate,
        CASE
            WHEN regexp_full_match(field[3], '[+-]?[0-9]+') THEN try_cast(field[3] AS INTEGER)
        END AS sourcecollectionidentifier,
        field[4] AS sourcecommonname,
        field[5] AS documentidentifier,
        field[6] AS counts,
        field[7] AS v2counts,
        field[8] AS themes,
        field[9] AS v2themes,
        field[10] AS locations,
        field[11] AS v2locations,
        field[12] AS persons,
        field[13] AS v2persons,
        field[14] AS organizations,
        field[15] AS v2organizations,
        field[16] AS v2tone,
        field[17] AS dates,
        field[18] AS gcam,
        field[19] AS sharingimage,
        field[20] AS relatedimages,
        field[21] AS socialimageembeds,
        field[22] AS socialvideoembeds,
        field[23] AS quotations,
        field[24] AS allnames,
        field[25] AS amounts,
        field[26] AS translationinfo,
        field[27] AS extras,
        published_at
    FROM lenient_fields
)
