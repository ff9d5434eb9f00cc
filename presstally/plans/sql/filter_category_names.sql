SELECT day, name FROM stripped_entries WHERE NOT contains(name, 'Category')
