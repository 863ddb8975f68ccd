"""Queries and jobs over saved model versions."""
