"""Reusable operators: null-aware anti joins, ranked picks, integrity checks,
graph components and table merges."""
