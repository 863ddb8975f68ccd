"""Queries and jobs over text lines."""
