SELECT * FROM articles WHERE allnames IS NOT NULL
