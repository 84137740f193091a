"""Relational operators over trip DataFrames: joins, deduplication, aggregates, checks."""
