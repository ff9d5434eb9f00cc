SELECT gkgrecordid, to_json(entries)::VARCHAR AS entries FROM trimmed_lists
