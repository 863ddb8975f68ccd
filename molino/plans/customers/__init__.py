"""Queries and jobs over labelled customers and the purchase classifier."""
