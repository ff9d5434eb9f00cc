SELECT
    gkgrecordid,
    to_json([entry FOR entry IN entries IF NOT contains(entry, 'Category')])::VARCHAR AS entries
FROM trimmed_lists
