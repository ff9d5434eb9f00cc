"""Data quality checks for the feed and its extracted names."""
