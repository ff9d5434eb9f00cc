"""Jobs that analyze daily trends in name mentions."""
