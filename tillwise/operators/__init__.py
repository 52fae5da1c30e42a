"""Reusable DataFrame transformations: cleaning, quality checks, joins, ranking and history."""
