SELECT day, name FROM stripped_entries
