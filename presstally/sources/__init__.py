"""Readers and writers: segment files, text reports and stored tables."""
