"""Operators and queries that prepare text documents for language-model training."""
