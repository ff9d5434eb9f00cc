SELECT pubdate, allnames FROM articles
