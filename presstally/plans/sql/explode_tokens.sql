SELECT day, unnest(flatten(parts)) AS token FROM trimmed_lists
