"""Jobs that analyse the co-occurrence graph of names in articles."""
