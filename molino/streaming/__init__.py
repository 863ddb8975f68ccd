"""Structured Streaming jobs over arriving lines, customer records and models."""
