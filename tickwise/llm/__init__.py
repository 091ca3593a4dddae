"""Operators that prepare large text and web tables as training data."""
