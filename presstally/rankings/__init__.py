"""Top-ten rankings of the archive, with extra cleaning, period and facet breakdowns and metrics."""
