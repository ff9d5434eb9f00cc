SELECT day_key AS day, name FROM list_entries WHERE name <> ''
