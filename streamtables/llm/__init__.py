"""Operators that prepare text, vectors and web archives for model training."""
