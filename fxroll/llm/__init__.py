"""Operators that prepare text, vectors and URLs as training data."""
