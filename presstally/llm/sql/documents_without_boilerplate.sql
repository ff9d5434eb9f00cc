WITH lines AS (
    SELECT source, trim(unnest(string_split(text, E'\n')), E' \t\r') AS line FROM documents
), boilerplate AS (
    SELECT coalesce(list(line), []) AS known
    FROM (SELECT line FROM lines WHERE line <> '' GROUP BY line HAVING count(DISTINCT source) >= 10)
), sifted AS (
    SELECT doc_id, string_split(text, E'\n') AS before,
           list_filter(before, lambda line: NOT list_contains(known, trim(line, E' \t\r'))) AS after
    FROM documents, boilerplate
)
SELECT doc_id,
       CASE WHEN before IS NOT NULL THEN coalesce(array_to_string(after, E'\n'), '') END AS text,
       coalesce(len(before) - len(after), 0) AS removed_lines
FROM sifted
