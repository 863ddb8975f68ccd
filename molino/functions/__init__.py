"""Column expressions: pure Catalyst, no Python evaluation."""
