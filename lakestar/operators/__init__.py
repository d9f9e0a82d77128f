"""Relational operators built from DataFrame calls: keys, loads, joins,
reshaping, aggregation and quality checks."""
