SELECT day, name, mentions FROM key_ranks
