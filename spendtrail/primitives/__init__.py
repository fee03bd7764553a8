"""Relational primitives that stay parallel under key skew."""
