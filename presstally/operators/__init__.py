"""Shared DataFrame operators for mention extraction, ranking, joins and ordering."""
