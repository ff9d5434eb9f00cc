SELECT gkgrecordid, to_json(parts)::VARCHAR AS parts FROM trimmed_lists
