"""Approximate aggregations using fixed-size sketches with documented error bounds."""
