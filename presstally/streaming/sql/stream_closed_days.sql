SELECT day, name, mentions, rnk FROM on_time_ranks WHERE rnk <= 10
