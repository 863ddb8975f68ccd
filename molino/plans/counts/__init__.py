"""Queries over stored word-count tables."""
