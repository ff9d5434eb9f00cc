SELECT day, name, mentions, rnk FROM strict_top_ten
