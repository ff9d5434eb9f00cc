"""Jobs that validate downloads and keep the stored tables up to date."""
