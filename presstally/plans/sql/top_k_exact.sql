SELECT day, name, mentions, place AS rnk FROM first_ten
