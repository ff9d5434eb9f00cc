SELECT day, {'name': name, 'mentions': mentions} AS entry FROM key_ranks
